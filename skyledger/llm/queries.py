"""Predefined queries, each applying one operator to a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    collocations,
    decontamination,
    language,
    lexical_index,
    lexical_search,
    licences,
    line_dedup,
    pieces,
    pii,
    quality,
    search,
    simhash,
    token_counts,
)
from skyledger.llm.corpus import (
    PIECE_MODEL,
    TOKEN_RANKS,
    is_held_out,
    read_documents,
    read_table,
    surrogate_key,
)
from skyledger.llm.vocabularies import get_tokenizer_path


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_documents(spark, sf_dir)
    train_labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    scored_df = quality.score_quality(
        docs, quality.fit_quality_model(docs, train_labels)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    docs = read_documents(spark, sf_dir)
    encoded_df = pieces.encode_pieces(
        docs, get_tokenizer_path(PIECE_MODEL), verify=True
    )
    return encoded_df.select("doc_id", "ids", "n_tokens", "round_trip")


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by quantised inner product for every 20th embedding."""
    vectors = search.quantize(read_table(spark, sf_dir, "embeddings"), scale=64)
    return search.top_k_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


TOP_INNER_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM whole q JOIN whole v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_documents(spark, sf_dir)
    model = language.fit_language_model(docs.where(~is_held_out()))
    predictions_df = language.identify_language(docs, model)
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def pseudonymised_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII in each document with surrogate values and report their positions."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    pseudonymised_df = pii.replace_personal_data(docs, surrogate_key(spark))
    return pseudonymised_df.withColumn("n_replaced", F.size("surrogates"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap, matched items and contamination status."""
    report = decontamination.find_contamination(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, text_no, size, unnest(list_transform(range(1, len(words) - size + 2),
        lambda i: {'start': i, 'said': array_to_string(words[i:i + size - 1], ' ')}),
        recursive := true)
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), found AS (
    SELECT d.id AS doc_id, i.id AS item_id, i.text_no, d.start, d.size, d.start - i.start AS shift
    FROM windows d JOIN windows i USING (said) WHERE i.is_item AND NOT d.is_item
), passages AS (
    SELECT doc_id, item_id, min(start) AS start, count(*) + max(size) - 1 AS length
    FROM (SELECT *, start - row_number() OVER (PARTITION BY doc_id, text_no, shift ORDER BY start)
        AS stretch FROM found)
    GROUP BY doc_id, item_id, text_no, shift, stretch
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items,
        max(length) AS longest_match
    FROM (SELECT *, unnest(range(start, start + length)) AS word FROM passages) GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated,
    coalesce(longest_match, 0) AS longest_match
FROM texts LEFT JOIN hits ON id = doc_id WHERE NOT is_item
"""


def sentence_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count with a per-sentence breakdown."""
    docs = read_documents(spark, sf_dir)
    counts_df = token_counts.count_by_section(docs, get_tokenizer_path(TOKEN_RANKS))
    return counts_df.select("doc_id", "n_tokens", "n_crossing", "sections")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return simhash.near_duplicate_groups(read_documents(spark, sf_dir))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's canonical digest and declared licences."""
    return licences.scan_licences(read_documents(spark, sf_dir))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines found in 10 or more documents; return line counts and the cleaned text's hash."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    deduplicated_df = line_dedup.drop_repeated_lines(docs, min_documents=10)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND key IN (
        SELECT key FROM keyed GROUP BY key HAVING count(DISTINCT doc_id) >= 10) AS is_dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 50 documents by lexical relevance for each benchmark item."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    index = lexical_index.build_index(read_documents(spark, sf_dir), benchmark_df)
    return lexical_search.search(index, benchmark_df, k=50)


RANKED_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), held AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS length FROM held
), normalisers AS (
    SELECT doc_id, 50 + 50 * sum(tf) * documents // length AS m
    FROM held, corpus GROUP BY doc_id, documents, length
), weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM held, corpus GROUP BY term, documents
), scored AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item)
    JOIN held USING (term) JOIN weights USING (term) JOIN normalisers USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 50
"""


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language by association score."""
    return collocations.find_collocations(read_documents(spark, sf_dir))


TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\n-\r]')) AS piece FROM documents)
), frequent AS (
    SELECT lang, phrase, size, count(*) AS f
    FROM (SELECT lang, size, unnest(list_transform(range(1, len(words) - size + 2),
        lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
        FROM pieces, range(1, 5) sizes(size))
    GROUP BY ALL HAVING f >= 30
), parts AS (
    SELECT whole.lang, whole.phrase, whole.size, whole.f AS a, first, last, part.phrase AS part,
        part.f
    FROM (SELECT *, array_to_string(string_split(phrase, ' ')[first:last], ' ') AS said
        FROM frequent, range(1, 5) firsts(first), range(1, 5) lasts(last)
        WHERE first <= last AND last <= size AND last - first + 1 < size) whole
    JOIN frequent part ON part.lang = whole.lang AND part.phrase = said
), weakest AS (
    SELECT lang, phrase, head.a, head.f AS l, tail.f AS r,
        (2000000 * head.a::HUGEINT // (l + r))::BIGINT AS score
    FROM parts head JOIN parts tail USING (lang, phrase)
    WHERE head.first = 1 AND tail.first = head.last + 1 AND tail.last = tail.size
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, head.last) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
ANTI JOIN (SELECT lang, part AS phrase FROM parts WHERE 100 * a >= 80 * f) USING (lang, phrase)
QUALIFY rank <= 2000
"""
