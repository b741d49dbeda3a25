"""Row-wise byte-level BPE encoding and decoding, without a shuffle."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm.arrays import (
    mark_run_starts,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    expand_spans,
    flatten_list_array,
)
from stayledger.llm.bpe_vocabulary import Vocabulary
from stayledger.llm.characters import CharacterClass, to_code_points, kinds
from stayledger.llm.tasks import ship_library, make_text_udf
from stayledger.sources.folders import read_note

# English contraction suffixes that byte-level tokenizers split off together with their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_DECODE_BATCH_ROWS = 128


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a vocabulary from a ``tokenizer.json`` on any file system that Spark can read."""
    return Vocabulary.from_json(read_note(spark, path))


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` of each row into ``token_ids``, replacing any existing column of that name.

    Null and empty texts produce no ids. Special tokens are never inserted, but those in the text map to their ids.
    """
    spark = documents.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    encode_udf = make_text_udf(
        spark, lambda texts: encode_batch(texts, broadcast_vocab.value), "array<int>"
    )
    return documents.withColumn("token_ids", encode_udf("text"))


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``token_ids`` of each row into ``decoded``, replacing any existing column of that name.

    Null lists, null ids and unknown ids decode to an empty string. Invalid UTF-8 is replaced with U+FFFD.
    """
    spark = encoded.sparkSession
    ship_library(spark)
    table = spark.sparkContext.broadcast(vocabulary.offset_table)

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        batches = (
            id_lists[i : i + _DECODE_BATCH_ROWS]
            for i in range(0, len(id_lists), _DECODE_BATCH_ROWS)
        )
        return pa.chunked_array(
            [decode_batch(batch, *table.value) for batch in batches], pa.string()
        ).combine_chunks()

    return encoded.withColumn("decoded", decode_udf("token_ids"))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one UDF. Chaining :func:`encode_texts` and :func:`decode_tokens` would encode twice."""
    spark = documents.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    output_cols = ["token_ids", "decoded"]

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = encode_batch(texts, broadcast_vocab.value)
        return pa.StructArray.from_arrays(
            [ids, decode_batch(ids, *broadcast_vocab.value.offset_table)], output_cols
        )

    result = make_text_udf(
        spark, encode_and_decode, "token_ids array<int>, decoded string"
    )("text")
    return documents.withColumns({name: result[name] for name in output_cols})


def encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct piece in the batch only once."""
    pieces, pieces_per_text = pretokenize(texts.to_pylist(), set(vocabulary.added))
    dict_array = pieces.dictionary_encode()
    ids, ids_per_piece = flatten_list_array(
        vocabulary.encode_pieces(dict_array.dictionary).take(dict_array.indices)
    )
    return build_list_array(
        ids,
        np.diff(lengths_to_offsets(ids_per_piece)[lengths_to_offsets(pieces_per_text)]),
    )


def decode_batch(
    id_lists: pa.Array, token_bytes: np.ndarray, token_offsets: np.ndarray
) -> pa.StringArray:
    """Decode each list of token ids, using a single vectorized gather from the vocabulary's offset table."""
    ids, ids_per_text = flatten_list_array(id_lists)
    in_vocab = (ids >= 0) & (ids < len(token_offsets) - 1)
    ids = np.where(in_vocab, ids, 0).astype(np.intp)
    lengths = (token_offsets[ids + 1] - token_offsets[ids]) * in_vocab
    data = token_bytes[expand_spans(token_offsets[ids], lengths)]
    texts = np.split(
        data, lengths_to_offsets(lengths)[lengths_to_offsets(ids_per_text)]
    )[1:-1]
    return pa.array(
        [text.tobytes().decode(errors="replace") for text in texts], pa.string()
    )


def pretokenize(
    texts: list[str], added_tokens: set[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces that tokens cannot cross. Return the flattened pieces and the count per text."""
    longest_first = sorted(added_tokens, key=len, reverse=True)
    added_token_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )
    segments = [
        segment
        for text in texts
        for segment in added_token_pattern.split(text)
        if segment
    ]
    code_points, lengths = to_code_points(segments)
    segment_ids = lengths_to_parent_indices(lengths)
    is_added = np.repeat(
        np.array([segment in added_tokens for segment in segments], bool), lengths
    )
    starts = np.flatnonzero(
        _find_piece_starts(code_points, segment_ids) & ~is_added
        | mark_run_starts(segment_ids)
    )

    data = "".join(texts).encode()
    character_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    offsets = np.append(character_offsets[starts], len(data))
    pieces = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pieces, np.diff(
        np.searchsorted(starts, lengths_to_offsets(np.array([*map(len, texts)])))
    )


def _find_piece_starts(code_points: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the standard byte-level split pattern starts a piece.

    A piece is a run of letters, numbers, whitespace or other characters. The last character of a whitespace run is
    split off and, if it is a plain space, prepended to the next piece. Contractions are separate pieces.
    """
    class_map = np.arange(len(CharacterClass), dtype=np.uint8)
    class_map[
        [CharacterClass.CAPITAL, CharacterClass.MARK, CharacterClass.PUNCTUATION]
    ] = (CharacterClass.LETTER, CharacterClass.SYMBOL, CharacterClass.SYMBOL)
    char_classes = class_map[kinds()[code_points]]
    is_segment_start = mark_run_starts(segment_ids)
    starts = np.append(mark_run_starts(char_classes) | is_segment_start, True)
    is_space = char_classes == CharacterClass.SPACE
    space_run_ends = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_segment_start[1:]
    )
    starts[space_run_ends] = True
    starts[space_run_ends[code_points[space_run_ends] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_segment_start[matches + offset]
            ]
        starts[matches + 1] = False
        starts[matches + len(suffix) + 1] = True
    return starts[:-1]
