"""Encode documents as SentencePiece token IDs and decode them back to text.

Each distinct word in the corpus is segmented once using the lattice. Token IDs for a bounded number
of frequent words are sent to every task, so these hot keys are never shuffled. Token IDs for all
other words are joined back to the documents that contain them, with the document text compressed
for the shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from reelpulse.llm.arrays import (
    SLICE_BYTES,
    Batches,
    split_by_weight,
    limit_arrow_batch_size,
    to_list_array,
    map_batches,
    slice_text_batches,
)
from reelpulse.llm.documents import drop_null_doc_ids, sanitize_text
from reelpulse.llm.piece_lattice import segment_words
from reelpulse.llm.piece_model import Codec, load_model
from reelpulse.llm.word_table import MAX_WORD_BYTES, WordTable
from reelpulse.session import stored

# Frequent words are chosen from a 1-in-N sample of documents. The sample affects only how a word's
# token IDs are looked up, never their values.
_PROBED = 10


def encode(docs: DataFrame, model_path: str, frequent_words: int = 2**18) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, token ``ids`` and a ``lossless`` round-trip flag.

    Token IDs match the SentencePiece library's, with no BOS or EOS tokens added. Null or empty text
    produces no tokens. Encoding is lossy if the model normalizes the text, if a character is out of
    vocabulary and there is no byte fallback, or if the text contains the model's whitespace marker.
    Duplicate rows are encoded identically, and rows with a null ``doc_id`` are dropped.
    """
    codec, pieces = load_model(model_path)
    texts = drop_null_doc_ids(docs).select(
        col("doc_id").cast("bigint"), sanitize_text()
    )
    frequent_counts = stored(
        _find_frequent_words(texts, codec, frequent_words), "frequent-words"
    )
    frequent_vocab = (
        frequent_counts.toArrow()
        .sort_by([("uses", "descending")])["word"]
        .combine_chunks()
    )
    extract_rare = partial(_extract_rare_words, codec=codec, frequent=frequent_vocab)
    rare_word_lists = map_batches(
        texts, extract_rare, "doc_id bigint, words array<string>"
    )
    deduped_word_lists = stored(
        rare_word_lists.withColumn("words", array_distinct("words")), "rare-words"
    )
    rare_words = deduped_word_lists.select("doc_id", explode("words").alias("word"))

    distinct_words = (
        frequent_counts.select("word", lit(True).alias("frequent"))
        .union(rare_words.select("word", lit(False)))
        .groupBy("word")
        .agg(F.max("frequent").alias("frequent"))
    )
    words_with_ids = stored(
        distinct_words.withColumn("word_id", monotonically_increasing_id()), "words"
    )
    lexicon = stored(segment_words(words_with_ids, pieces), "lexicon")
    frequent_codes = lexicon.filter("frequent").select("codes").toArrow()["codes"]
    known_codes = _lookup_token_ids(
        WordTable(frequent_vocab).words, frequent_codes.combine_chunks(), codec
    )
    # Release the lookup's temporary memory, which Arrow would otherwise retain for the session.
    pa.default_memory_pool().release_unused()
    rare_codes_by_doc = stored(
        rare_words.join(lexicon.hint("merge"), "word")
        .groupBy("doc_id")
        .agg(collect_list("codes").alias("codes")),
        "rare-codes",
    )
    compressed_texts = map_batches(
        texts, _compress_texts, "doc_id bigint, bytes int, packed binary"
    )
    return map_batches(
        compressed_texts.join(rare_codes_by_doc.hint("merge"), "doc_id", "left"),
        partial(
            _assemble_token_ids,
            codec=codec,
            frequent=frequent_vocab,
            known_codes=known_codes,
        ),
        "doc_id bigint, ids array<int>, lossless boolean",
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    A null array decodes to an empty string, and control tokens are skipped. Null and invalid IDs
    decode to the unknown piece, and each invalid UTF-8 byte to a replacement character.
    """
    codec, _ = load_model(model_path)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return codec.decoded(ids)

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("text", decode_ids("ids"))


def _find_frequent_words(texts: DataFrame, codec: Codec, max_words: int) -> DataFrame:
    sample = texts.filter(pmod(xxhash64("doc_id"), lit(_PROBED)) == 0)
    return (
        map_batches(
            sample, partial(_count_words, codec=codec), "word string, uses bigint"
        )
        .filter(octet_length("word") <= MAX_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(desc("uses"), octet_length("word"), "word")
        .limit(max_words)
    )


def _count_words(batches: Batches, codec: Codec) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pa.chunked_array(
            codec.words(chunk["text"])[0] for chunk in slice_text_batches([batch])
        )
        yield pa.record_batch(words.value_counts().flatten(), ["word", "uses"])


def _extract_rare_words(
    batches: Batches, codec: Codec, frequent: pa.Array
) -> Iterator[pa.RecordBatch]:
    frequent_lookup = WordTable(frequent)
    for batch in slice_text_batches(batches):
        words, offsets = codec.words(batch["text"])
        rare_indices = np.flatnonzero(frequent_lookup.find(words) < 0)
        rare_word_lists = to_list_array(
            words.take(rare_indices), np.searchsorted(rare_indices, offsets)
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "words": rare_word_lists})


def _compress_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        compressed = pa.array(map(compressor.compress, texts.to_pylist()), pa.binary())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "bytes": pc.binary_length(texts),
                "packed": compressed,
            }
        )


def _assemble_token_ids(
    batches: Batches, codec: Codec, frequent: pa.Array, known_codes: pa.Array
) -> Iterator[pa.RecordBatch]:
    frequent_lookup = WordTable(frequent)
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for row_slice in split_by_weight(batch["bytes"].to_numpy(), SLICE_BYTES):
            rows = batch[row_slice]
            texts = pa.array(
                map(decompressor.decompress, rows["packed"].to_pylist()), pa.string()
            )
            words, offsets = codec.words(texts)
            code_indices = frequent_lookup.find(words)
            rare_indices = np.flatnonzero(code_indices < 0)
            code_indices[rare_indices] = len(known_codes) + np.arange(len(rare_indices))
            rare_codes = _lookup_token_ids(
                words.take(rare_indices), rows["codes"].flatten(), codec
            )
            codes = pa.concat_arrays([known_codes, rare_codes]).take(code_indices)
            ids = codec.id_lists(codes, offsets)
            lossless = pc.equal(codec.decoded(ids), texts)
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "ids": ids, "lossless": lossless}
            )


def _lookup_token_ids(words: pa.Array, codes: pa.Array, codec: Codec) -> pa.Array:
    """Look up each word's packed token IDs in ``codes``.

    A word with no match is an unknown character and gets the codec's fallback encoding.
    """
    code_indices = (
        pc.index_in(words, codec.spelled(codes)).fill_null(-1).to_numpy().copy()
    )
    unknown_indices = np.flatnonzero(code_indices < 0)
    code_indices[unknown_indices] = len(codes) + np.arange(len(unknown_indices))
    return pa.concat_arrays([codes, codec.fallback(words.take(unknown_indices))]).take(
        code_indices
    )
