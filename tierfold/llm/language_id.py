"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from collections import defaultdict
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tierfold.frames import aggregate
from tierfold.llm.arrays import binary_rows, flat_bytes, lengths_to_offsets, row_sums
from tierfold.llm.corpus import SAMPLE_HASH_SQL, drop_null_ids, valid_utf8_text
from tierfold.llm.tasks import with_computed_columns
from tierfold.llm.words import to_bytes_list
from tierfold.workspace import materialise_with_metrics

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
EXCERPT_CHARS = 256

# Compress in chunks, because back-references within a long text soon outweigh any dictionary.
PIECE_BYTES = 2048

# Without a compressible run, zstandard stores very short chunks uncompressed, regardless of the dictionary.
PADDING = b" " * 48

# The relative margin at which the score is about 0.63.
MARGIN_SCALE = 0.1


@dataclass(frozen=True)
class LanguageDictionaries:
    """One zstandard raw-content dictionary per language: plain text used as compression history for each chunk."""

    dictionaries: dict[str, bytes]
    min_margin: float

    def classify(self, texts: pa.Array) -> pa.RecordBatch:
        """Return ``lang_pred``, ``score`` and ``rejected`` for each text."""
        languages = np.array([*self.dictionaries, UNDETERMINED], object)
        best_index = np.full(len(texts), -1)
        margin = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if self.dictionaries:
            normalised = _normalise_texts(texts.filter(has_letters))
            # With only one language, use compression without a dictionary as the baseline.
            dict_contents = [*self.dictionaries.values(), b""][
                : max(2, len(self.dictionaries))
            ]
            sizes = np.array(
                [
                    compressed_sizes(normalised, dict_content)
                    for dict_content in dict_contents
                ]
            )
            best_index[has_letters] = sizes[: len(self.dictionaries)].argmin(axis=0)
            best_size, second_size = (
                sizes if len(self.dictionaries) == 1 else np.sort(sizes, axis=0)[:2]
            )
            margin[has_letters] = np.maximum(second_size - best_size, 0) / best_size
        return pa.record_batch(
            {
                "lang_pred": pa.array(languages[best_index], pa.string()),
                "score": 1 - np.exp(-margin / MARGIN_SCALE),
                "rejected": (best_index < 0) | (margin < self.min_margin),
            }
        )


def compressed_sizes(texts: list[bytes], dict_content: bytes) -> list[int]:
    """Return each text's total compressed size in bytes, using ``dict_content`` as the dictionary for every chunk."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5,
        dict_size=len(dict_content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    return [
        sum(
            len(compress(text[offset : offset + PIECE_BYTES] + PADDING))
            for offset in range(0, len(text), PIECE_BYTES)
        )
        for text in texts
    ]


def build_dictionaries(
    docs: DataFrame, excerpts: int = 384, min_margin: float = 0.005
) -> LanguageDictionaries:
    """Build a dictionary for each ``lang`` from a sample of at most ``excerpts`` documents.

    Each sampled document contributes one excerpt at a random offset. Rows with a null id, a null
    language or no letters are ignored, and excerpts are deduplicated. If no rows remain, the model
    has no languages. The model rejects a text if the relative margin between its best and
    second-best compressed sizes is below ``min_margin``.
    """
    labelled = (
        drop_null_ids(docs)
        .filter("lang IS NOT NULL")
        .selectExpr("doc_id", "string(lang) AS lang", "text")
    )
    doc_counts, metrics = materialise_with_metrics(
        aggregate(labelled, ["lang"], documents="count(*)"), languages="count(*)"
    )
    if metrics["languages"] > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; every text would be compressed once for each"
        )

    # Sample about twice the required rows per language, so a dominant one sends no more to the driver than a rare one.
    sampled_docs = labelled.join(broadcast(doc_counts), "lang").filter(
        f"{SAMPLE_HASH_SQL} * documents < {2 * excerpts}"
    )
    start_expr = f"1 + pmod(xxhash64(doc_id, 'place'), greatest(1, length(text) - {EXCERPT_CHARS} + 1))"
    sampled_excerpts = (
        sampled_docs.withColumn("text", valid_utf8_text())
        .filter(r"text RLIKE r'\p{L}'")
        .selectExpr(
            "lang",
            f"{SAMPLE_HASH_SQL} AS lot",
            f"substring(text, int({start_expr}), {EXCERPT_CHARS}) AS text",
        )
    )
    sorted_excerpts = sampled_excerpts.toArrow().sort_by(
        [(name, "ascending") for name in sampled_excerpts.columns]
    )

    by_language = defaultdict(dict)
    for language, excerpt in zip(
        sorted_excerpts["lang"].to_pylist(),
        _normalise_texts(sorted_excerpts["text"]),
        strict=True,
    ):
        by_language[language][excerpt] = None
    dictionaries = {
        language: b" ".join(islice(unique_excerpts, excerpts))
        for language, unique_excerpts in by_language.items()
    }
    return LanguageDictionaries(dictionaries, min_margin)


def identify_languages(docs: DataFrame, model: LanguageDictionaries) -> DataFrame:
    """Add ``lang_pred``, a ``score`` from 0 to 1 that increases with the margin, and ``rejected`` to ``docs``.

    Requires no shuffle and does not truncate long texts. Null texts and texts without letters are
    labelled ``und``, scored 0 and rejected, as are all texts if the model has no languages. A text
    rejected for a low margin still gets its best prediction, with ties broken by language name. Every
    row is classified, including duplicates and rows with a null id. Existing columns are preserved
    unless they share a name with an output column. Empty input returns an empty result.
    """
    return with_computed_columns(
        docs,
        valid_utf8_text(),
        model.classify,
        "lang_pred string, score double, rejected boolean",
    )


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lower-case each text, collapse each run of ASCII non-letters to one space, and ensure a leading space."""
    data, offsets = flat_bytes(pc.utf8_lower(texts))
    is_letter = (data - np.uint8(ord("a")) < 26) | (data >= 0x80)
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    normalised = np.where(is_letter, data, np.uint8(ord(" ")))[keep_mask]
    return [
        b" " + text
        for text in to_bytes_list(
            binary_rows(
                normalised, lengths_to_offsets(row_sums(keep_mask, np.diff(offsets)))
            )
        )
    ]
