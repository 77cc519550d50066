"""Predefined corpus jobs over a directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` returning one row per document. Jobs that train a
model exclude one fold and flag it as ``held_out`` for evaluation. Where a result can be expressed in
plain SQL, a ``<NAME>_SQL`` constant holds the DuckDB reference query that the tests compare against.
"""

from pyspark.sql import DataFrame, SparkSession

from tierfold.frames import with_columns
from tierfold.llm.corpus import TEXT_VERSION_SQL, select_texts
from tierfold.llm.decontamination import contamination_report
from tierfold.llm.exact_dedup import exact_duplicates
from tierfold.llm.jaccard_join import near_duplicate_groups
from tierfold.llm.language_id import (
    LanguageDictionaries,
    build_dictionaries,
    identify_languages,
)
from tierfold.llm.language_model import (
    score_with_attention,
    train_attention_model,
    with_subwords,
)
from tierfold.llm.mixing import MixConfig, mix_sources
from tierfold.llm.quality import score_quality, train_quality_model
from tierfold.llm.substring_dedup import remove_repeated_substrings
from tierfold.llm.subwords import SubwordEncoder, tokenizer_file
from tierfold.llm.token_files import read_token_files, write_token_files
from tierfold.llm.toxicity import score_toxicity, train_toxicity_model
from tierfold.llm.unigram import compute_unigram_scores
from tierfold.workspace import materialise, new_folder_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
DEFAULT_MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)


def in_fold(fold_index: int, n_folds: int) -> str:
    """Return a SQL predicate for one of ``n_folds`` deterministic folds. Null ids match all, so are always held out."""
    return f"coalesce(crc32(string(doc_id)) % {n_folds} = {fold_index}, true)"


TOXICITY_HELD_OUT = in_fold(0, 5)
QUALITY_HELD_OUT = in_fold(1, 3)
LANGUAGE_HELD_OUT = in_fold(2, 4)
LIKELIHOOD_HELD_OUT = in_fold(2, 7)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_default_dictionaries(
    spark: SparkSession, data_dir: str
) -> LanguageDictionaries:
    """Build dictionaries for the labelled languages of the documents outside the held-out fold."""
    return build_dictionaries(
        table(spark, data_dir, "documents").filter(f"NOT {LANGUAGE_HELD_OUT}")
    )


def token_file_digests(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in the shared directory, read them back, and summarise each document."""
    output_dir = new_folder_path(docs.sparkSession, "token-files")
    write_token_files(
        docs, output_dir, SubwordEncoder.from_file(tokenizer_file(VOCABULARY)), END_ID
    )
    stored = read_token_files(docs.sparkSession, output_dir)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the ``toxic`` labels and score each document."""
    docs = with_columns(table(spark, data_dir, "documents"), held_out=TOXICITY_HELD_OUT)
    labels = (
        table(spark, data_dir, "labels")
        .filter(f"NOT {TOXICITY_HELD_OUT}")
        .selectExpr("doc_id", "toxic AS label")
    )
    return score_toxicity(docs, train_toxicity_model(docs, labels)).select(
        "doc_id", "held_out", "score", "predicted"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicated 200-byte substrings, and hash the remaining text."""
    return remove_repeated_substrings(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, token count and token id checksum after a round trip through token files."""
    return token_file_digests(table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a mix of 1.5 times the corpus size, capped at two epochs."""
    return mix_sources(
        table(spark, data_dir, "documents"), DEFAULT_MIX_CONFIG
    ).documents


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the ``quality`` labels and score each document."""
    docs = with_columns(table(spark, data_dir, "documents"), held_out=QUALITY_HELD_OUT)
    labels = (
        table(spark, data_dir, "labels")
        .filter(f"NOT {QUALITY_HELD_OUT}")
        .selectExpr("doc_id", "quality AS label")
    )
    return score_quality(docs, train_quality_model(docs, labels)).select(
        "doc_id", "held_out", "score", "predicted"
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag predictions whose margin is too small to be reliable."""
    docs = with_columns(table(spark, data_dir, "documents"), held_out=LANGUAGE_HELD_OUT)
    labelled = identify_languages(docs, build_default_dictionaries(spark, data_dir))
    return labelled.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a subword self-attention model and a word unigram model."""
    docs = table(spark, data_dir, "documents")
    encoder = SubwordEncoder.from_file(tokenizer_file(VOCABULARY))
    texts = select_texts(docs, f"{LIKELIHOOD_HELD_OUT} AS held_out").selectExpr(
        "*", TEXT_VERSION_SQL
    )
    encoded = materialise(with_subwords(texts, encoder).drop("text"))
    scored = score_with_attention(
        encoded, train_attention_model(encoded.filter("NOT held_out"), encoder)
    )
    baseline = compute_unigram_scores(docs, f"NOT {LIKELIHOOD_HELD_OUT}")
    join_keys = ["doc_id", "version"]
    joined = baseline.join(
        scored.drop("subwords").dropDuplicates(join_keys).hint("merge"), join_keys
    )
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that match 11 of 13 consecutive tokens of a benchmark item."""
    return contamination_report(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the document to keep in each group of exact duplicates, and hash the normalised text."""
    groups = exact_duplicates(table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "sha2(text, 256) AS text_sha256"
    )


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_COPIES_SQL = rf"""
WITH RECURSIVE
    split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest(
            [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other_id FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
    reach(doc_id, other_id) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT reach.doc_id, links.other_id FROM reach JOIN links ON links.doc_id = reach.other_id)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents WHERE doc_id IS NOT NULL)
WINDOW same AS (PARTITION BY lowered)
"""
