"""Convert raw documents to training token IDs: filter, deduplicate, decontaminate, mask, tokenize.

Each stage takes a session, the previous stage's output, and the corpus directory. Every stage but
the last preserves its input columns. All stages accept an empty DataFrame; see each underlying
operator for how it handles malformed rows.
"""

import argparse
import uuid
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import decontamination, language, pieces, pii, simhash
from skyledger.llm.columns import unique_column_name
from skyledger.llm.corpus import (
    PIECE_MODEL,
    SURROGATE_KEY_SETTING,
    read_documents,
    read_table,
    surrogate_key,
)
from skyledger.llm.vocabularies import get_tokenizer_path
from skyledger.session import build_session, materialize_as_table, require_shared_path
from skyledger.sources.files import Folder


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: language.LanguageModel | None = None,
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below 0.3 in every language.

    By default the model is fitted on the documents' `lang` labels. If the model has no languages,
    warn and keep every document that contains a letter.
    """
    model = model or language.fit_language_model(docs)
    if not model.languages:
        warnings.warn(
            "no document has a language label, so none is rejected for one",
            stacklevel=2,
        )
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.filter_by_language(docs, model, min_score=0.3)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact or near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars` for the modified documents."""
    spans_col = unique_column_name(docs, "surrogates")
    masked_df = pii.replace_personal_data(
        docs, surrogate_key(spark), spans_column=spans_col
    )
    length = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return masked_df.withColumn("n_chars", length).drop(spans_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its SentencePiece token IDs, verifying the round trip."""
    return pieces.encode_pieces(
        docs, get_tokenizer_path(PIECE_MODEL), verify=True
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_surrogates", replace_personal_data),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, work_dir: str
) -> dict[str, str]:
    """Like `run`, but checkpoint under `work_dir` and return each stage's output path.

    A stage is marked done once its output is fully written, and later calls resume after the last
    completed stage. Use a new `work_dir` if the corpus or the PII key changes. Nothing is deleted.
    """
    checkpoint_dir = Folder(spark, work_dir)
    output_paths = {}
    latest_path = None
    require_shared_path(spark, checkpoint_dir.address())
    for name, stage in STAGES:
        if not checkpoint_dir.holds(f"{name}.done"):
            docs = (
                spark.read.parquet(latest_path)
                if latest_path
                else read_documents(spark, sf_dir)
            )
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{attempt_dir}")
            checkpoint_dir.publish_text(f"{name}.done", attempt_dir)
        latest_path = output_paths[name] = (
            f"{work_dir}/{checkpoint_dir.read_text(f'{name}.done')}"
        )
    return output_paths


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's document count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training ids."
    )
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "work", help="the folder for the results; name it again to resume"
    )
    options = parser.parse_args(argv)
    spark = build_session()
    if not spark.conf.get(SURROGATE_KEY_SETTING, None):
        parser.error(f"set {SURROGATE_KEY_SETTING}; the default key is public")
    for name, output_path in run_with_checkpoints(
        spark, options.corpus, options.work
    ).items():
        print(name, spark.read.parquet(output_path).count(), output_path, sep="\t")


if __name__ == "__main__":
    main()
