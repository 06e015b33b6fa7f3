"""Counts that describe a text, from built-in functions alone and without a shuffle."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    concat_ws,
    flatten,
    get,
    inline,
    left,
    length,
    lit,
    ltrim,
    regexp_count,
    rtrim,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wattledger.llm import documents as docs

# The commonest function words of English, French, German and Spanish, a language to a line.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this from are have
    de la le et les des en un du une que est pour qui dans par sur au pas
    der die und den von zu das mit sich auf für ist im dem nicht ein eine
    el y los se del las por con no una su para es al lo
""".split()

_POSITION_MASK = 2**31 - 1


def text_statistics(
    documents: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """One row per input row: its key, `doc_id` and these counts, all 0 for a null or empty text.

    - `n_words`, `n_distinct_words`; `n_stop_words`, in lower case, capitalised or in capitals
    - `n_repeat_words`: words in any three-word window that the text has more than once
    - `word_chars`: code points in words; of those `n_capitals`, `n_non_letters`, and `n_symbols`,
      which are the markup characters `#*$%&|<>`
    - `n_lines`: lines with a word; of those `n_dup_lines` equal an earlier one, `n_bullet_lines`
      start as a list item and `n_cut_lines` end in an ellipsis
    """
    text = docs.text_or_empty()
    spellings = sorted(
        {form for w in stop_words for form in (w, w.capitalize(), w.upper())}
    )

    def matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        named = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "word_chars": length(concat_ws("", words)),
            "n_capitals": matches(r"\p{Lu}"),
            "n_non_letters": matches(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
            "n_symbols": matches("[#*$%&|<>]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(F.filter(lines, _is_list_item)),
            "n_cut_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )
    parts = struct(docs.words(text).alias("words"), lines.alias("lines"))
    # Unlike an alias, `inline` keeps a later filter from computing the counts all over again.
    counted = inline(transform(array(parts), counts))
    return documents.select(*docs.key(), docs.doc_id(), counted)


def _is_list_item(line: Column) -> Column:
    return left(ltrim(line), lit(2)).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    bare = rtrim(line, lit(" \t\r"))
    return bare.endswith("...") | bare.endswith("…")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Sort the windows by a hash, and compare the words only of those whose hashes are equal."""

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def hashed(start: Column) -> Column:
        return xxhash64(*window(start)).bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

    def spelled(entry: Column) -> Column:
        start = entry.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("window"), start.alias("start")
        )

    entries = transform(sequence(lit(0), size(words) - 3), hashed)
    suspects = _filter_duplicate_entries(entries, lambda entry: shiftright(entry, 31))
    repeated = _filter_duplicate_entries(
        transform(suspects, spelled), lambda entry: entry["window"]
    )
    covered = transform(
        repeated, lambda entry: sequence(entry["start"], entry["start"] + 2)
    )
    return when(size(words) > 3, size(array_distinct(flatten(covered)))).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, leading: Callable[[Column], Column]
) -> Column:
    """The entries that share their leading part with another, which makes them neighbours."""

    def of_sorted(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            before = leading(get(ordered, place - 1))
            after = leading(get(ordered, place + 1))
            return (leading(entry) == before) | (leading(entry) == after)

        return F.filter(ordered, has_twin)

    # As the argument of a lambda the array is sorted once, and not once for every entry.
    return transform(array(sort_array(entries)), of_sorted)[0]
