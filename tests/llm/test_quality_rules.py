import re
from collections import Counter

from tests.llm.corpora import (
    assert_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    split_words,
)
from wattledger.llm import queries
from wattledger.llm.quality_rules import QualityRule, apply_quality_rules

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def counted(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for n in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        len(symbols),
        n_dup_lines,
        len(repeated_positions),
    )


def test_edge_case_counts_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        *enumerate(["a a a", "a a a a", "a b c\na b c \n \n \na b c", "<#|"]),
    ]
    assert_rows(
        apply_quality_rules(create_documents_df(spark, rows)),
        COUNT_COLUMNS,
        [counted(*row) for row in rows],
    )


def test_each_rule_flags_only_its_target_text(spark):
    clean_text = generate_text(1, 120, 12)
    lines = clean_text.split("\n")
    texts_by_rule = {
        None: clean_text,
        "length": generate_text(1, 49),
        "repetition": f"{generate_text(1, 40)} {generate_text(1, 40)}",
        "word_length": clean_text + " " + "x" * 1000,
        "symbols": clean_text.replace("e", "#"),
        "non_letters": clean_text + " " + " ".join(str(10**7 + n) for n in range(80)),
        "capitals": clean_text.upper(),
        "stop_words": clean_text.replace(" ", "s ").replace("\n", "s\n"),
        "line_length": generate_text(1, 120, 2),
        "duplicate_lines": "".join(f"{line}\nagain\nagain\n" for line in lines),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "cut_lines": clean_text.replace("\n", "... \r\n"),
    }
    result_df = apply_quality_rules(
        create_documents_df(spark, list(enumerate(texts_by_rule.values())))
    ).orderBy("doc_id")
    actual = [(row.broken_rules, row.kept) for row in result_df.collect()]
    assert actual == [([name] if name else [], name is None) for name in texts_by_rule]


def test_bounds_are_inclusive_and_empty_text_skips_ratio_rules(spark):
    rules = [
        QualityRule("symbols", "n_symbols", per="n_words", at_least=0.25, at_most=0.5)
    ]
    rows = [(1, "# a"), (2, "# a b c"), (3, "## a"), (4, "# a b c d"), (5, None)]
    expected = [(1, True), (2, True), (3, False), (4, False), (5, True)]
    assert_rows(
        apply_quality_rules(create_documents_df(spark, rows), rules),
        ["doc_id", "kept"],
        expected,
    )


def test_keeps_clean_and_rejects_low_quality_sample_documents(spark, sample_folder):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, sample_folder).collect()
    }
    for row in read_stored_rows(sample_folder):
        _, n_words, *_, n_repeat_words = expected = counted(*row)
        assert rows_by_id[row[0]][:7] == (
            *expected,
            n_words < 50 or 2 * n_repeat_words > n_words,
        )
    for doc_id, quality in read_stored_rows(
        sample_folder, "labels", ["doc_id", "quality"]
    ):
        assert rows_by_id[doc_id].kept == (
            quality == 1 and not rows_by_id[doc_id].base_failed
        )


def test_physical_plan_has_no_python_udf_or_shuffle(spark, sample_folder, capsys):
    queries.quality_verdicts(spark, sample_folder).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
