import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.corpus import TOKEN_RANKS
from skyledger.llm.queries import sentence_tokens
from skyledger.llm.token_counts import (
    ALLOCATION_RULES,
    count_by_field,
    count_by_section,
)
from skyledger.llm.vocabularies import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    get_executed_plan,
    generate_prose,
    read_parquet_rows,
    table,
)


@pytest.fixture(scope="module")
def ranks():
    return get_tokenizer_path(TOKEN_RANKS)


@pytest.fixture(scope="module")
def spans_of():
    """Return a function that computes the character offsets of each token.

    Uses Hugging Face tokenizers with the same vocabulary as an independent reference.
    """
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def assert_counts_match_reference(row, token_spans, rule):
    sections = row["sections"]
    char_to_section = [
        n
        for n, section in enumerate(sections)
        for _ in range(section["start"], section["end"])
    ]
    counts, n_crossing = [0] * len(sections), 0
    for start, end in token_spans:
        section_ids = char_to_section[start:end]
        section_by_rule = {"first": section_ids[0], "last": section_ids[-1]}
        counts[section_by_rule.get(rule, max(section_ids, key=section_ids.count))] += 1
        n_crossing += section_ids[0] != section_ids[-1]
    assert [section["n_tokens"] for section in sections] == counts
    assert (row["n_tokens"], row["n_crossing"]) == (len(token_spans), n_crossing)


def test_query_matches_reference_tokenizer_offsets(spark, small_dir, spans_of):
    rows = collect_sorted(sentence_tokens(spark, small_dir))
    for row, doc in zip(rows, read_parquet_rows(small_dir, "documents"), strict=True):
        assert_counts_match_reference(row, spans_of(doc["text"]), "largest")
    assert sum(row["n_crossing"] for row in rows) > 0


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_allocation_rules_with_mid_word_section_boundaries(
    spark, ranks, spans_of, rule
):
    texts = [
        *EDGE_CASE_TEXTS,
        "the international association",
        generate_prose(1, 200),
        " " * 2_050 + "x\n\n y",
    ]
    docs = documents(spark, texts * 2)
    for row in collect_sorted(
        count_by_section(docs, ranks, section_end="[aeio漢😀]", rule=rule)
    ):
        assert_counts_match_reference(row, spans_of(row["text"]), rule)


def test_handles_long_texts_and_column_name_collisions(spark, ranks):
    texts = ["One word. " * 100_000, " " * 1_200_000 + "x", "a" * 200_000]
    docs = documents(spark, texts).withColumns(
        {"counted": F.lit(1), "n_tokens": F.lit("old")}
    )
    counts_df = count_by_section(docs, ranks)
    assert counts_df.columns == [
        "doc_id",
        "text",
        "counted",
        "n_tokens",
        "n_crossing",
        "sections",
    ]
    assert "Exchange" not in get_executed_plan(counts_df)
    section_total = F.expr("aggregate(sections.n_tokens, 0, (a, b) -> a + b) AS shared")
    rows = collect_sorted(counts_df.select("doc_id", "n_tokens", section_total))
    assert [row["n_tokens"] for row in rows] == [300_001, 1_200_000, 50_000]
    assert all(row["shared"] == row["n_tokens"] for row in rows)
    assert count_by_section(docs.limit(0), ranks).count() == 0


def test_field_and_separator_tokens_sum_to_total(spark, ranks):
    rows = [
        (0, "Hello world", "How are you"),
        (1, None, "Fine"),
        (2, "", None),
        (3, "Hi", ""),
    ]
    input_df = table(spark, rows, "doc_id int, title string, body string")
    result_rows = collect_sorted(count_by_field(input_df, ranks, ["title", "body"]))
    actual = [
        (*dict(r["field_tokens"]).values(), r["n_outside"], r["n_tokens"])
        for r in result_rows
    ]
    assert actual == [(2, 3, 2, 7), (0, 1, 0, 1), (0, 0, 0, 0), (1, 0, 0, 1)]


@pytest.mark.parametrize(
    "rule, shares",
    [("first", [1, 0, 0, 0]), ("largest", [0, 0, 1, 0]), ("last", [0, 0, 0, 1])],
)
def test_token_spanning_three_fields_is_allocated_by_rule(spark, ranks, rule, shares):
    input_df = table(
        spark, [("inf", None, "orma", "tion")], "a string, b string, c string, d string"
    )
    row = count_by_field(input_df, ranks, list("abcd"), separator="", rule=rule).first()
    assert [row.field_tokens[name] for name in "abcd"] == shares
    assert (row.n_tokens, row.n_crossing) == (1, 1)


def test_rejects_unknown_rule(spark, ranks):
    with pytest.raises(ValueError, match="rule"):
        count_by_section(documents(spark, []), ranks, rule="nearest")
