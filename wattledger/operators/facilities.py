"""List sites and resolve free-text mentions to facility ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wattledger.functions.text import words
from wattledger.operators.ordering import with_row_number
from wattledger.operators.requests import answer_distinct_requests
from wattledger.sources.workspace import materialize

LISTED_COLUMNS = (
    "facility_id",
    "name",
    "type",
    "city",
    "grid_region",
    "floor_area_sqm",
)

# Number of salt buckets for the word join key, to avoid skew on common words such as "office".
_WORD_SHARDS = 256


def list_facilities(facilities: DataFrame) -> DataFrame:
    """Return every site with its `list_position` in id order."""
    numbered = with_row_number(
        facilities.select(*LISTED_COLUMNS), ["facility_id"], "list_position"
    )
    return numbered.select("list_position", *LISTED_COLUMNS)


def resolve_facilities(mentions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Add `status`, `n_candidates` and `facility_id` to rows that have a `facility_text`.

    A site is a candidate if its id, name, city and type together contain every word of the text
    except "the". The status is `none` for a text without words, otherwise `unknown`, `matched` or
    `ambiguous`. `facility_id` is set only when there is exactly one candidate.
    """
    tokenized = mentions.withColumn(
        "words", array_remove(words("facility_text"), "the")
    )
    matches = answer_distinct_requests(
        tokenized, ["words"], lambda phrases: _match_candidates(phrases, facilities)
    )
    n_candidates = zeroifnull("n_found")
    status = (
        when(size("words") == 0, "none")
        .when(n_candidates == 0, "unknown")
        .when(n_candidates == 1, "matched")
        .otherwise("ambiguous")
    )
    return matches.select(
        *mentions.columns,
        status.alias("status"),
        n_candidates.alias("n_candidates"),
        when(n_candidates == 1, col("first_found")).alias("facility_id"),
    )


def _match_candidates(phrases: DataFrame, facilities: DataFrame) -> DataFrame:
    """Count the sites that contain all of each phrase's `words`.

    Each phrase probes an inverted index with its rarest word only, so the join fans out only for
    the few phrases that consist entirely of common words.
    """
    sites = facilities.select(
        "facility_id",
        words(concat_ws(" ", "facility_id", "name", "city", "type")).alias(
            "site_words"
        ),
        pmod(xxhash64("facility_id"), lit(_WORD_SHARDS)).alias("shard"),
    )
    postings = materialize(sites.withColumn("word", explode("site_words")))
    vocabulary = postings.groupBy("word").agg(
        count("*").alias("n_sites"), collect_set("shard").alias("shards")
    )
    # An out-of-vocabulary word sorts first and has null shards, so the explode drops its phrase.
    probes = (
        phrases.withColumn("word", explode("words"))
        .join(vocabulary, "word", "left")
        .groupBy("words")
        .agg(F.min(struct("n_sites", "word", "shards")).alias("rarest"))
        .select("words", "rarest.word", explode("rarest.shards").alias("shard"))
    )
    return (
        postings.join(materialize(probes), ["word", "shard"])
        .where(size(array_except("words", "site_words")) == 0)
        .groupBy("words")
        .agg(count("*").alias("n_found"), F.min("facility_id").alias("first_found"))
    )
