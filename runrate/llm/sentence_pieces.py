"""SentencePiece encoding with byte offsets into the original text, and decoding.

Texts are normalised here using the model's precompiled character map, which tracks the source
offset of each normalised byte. The library only performs segmentation, once per distinct word in a
batch. Piece lengths give offsets in the normalised text, and the alignment maps those back to the
source. No shuffle is required.
"""

import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from runrate.llm.character_map import SPACE_SYMBOL, CharacterMap, Normaliser
from runrate.llm.texts import map_words, sizes_to_offsets, map_text_batches


@dataclass(frozen=True)
class PieceModel:
    """A full SentencePiece processor with a standalone normaliser and segmenter.

    ``sizes`` holds the byte length of each piece. ``word_ends`` lists additional word delimiters
    that are safe to split on because no piece joins them to the preceding word.
    """

    library: SentencePieceProcessor
    normaliser: Normaliser
    segmenter: SentencePieceProcessor
    sizes: np.ndarray
    word_ends: bytes

    def encode(
        self, texts: pa.StringArray, add_bos: bool, add_eos: bool
    ) -> list[pa.ListArray]:
        """Return three lists per text: token ids and their start and end source byte offsets."""
        raw_texts = texts.cast(pa.binary()).to_pylist()
        normalised, alignments = zip(*map(self.normaliser.normalise, raw_texts))
        pieces = map_words(
            pa.array(normalised, pa.string()), self._segment, self.word_ends
        )
        piece_offsets = pieces.offsets.to_numpy()
        ids, sizes = (column.to_numpy() for column in pieces.values.flatten())

        offsets = sizes_to_offsets(np.diff(piece_offsets) + add_bos + add_eos)
        output = np.zeros((3, offsets[-1]), np.int32)
        for row, alignment in enumerate(alignments):
            piece_slice = slice(piece_offsets[row], piece_offsets[row + 1])
            source_offsets = alignment[sizes_to_offsets(sizes[piece_slice])]
            output_slice = slice(offsets[row] + add_bos, offsets[row + 1] - add_eos)
            output[:, output_slice] = (
                ids[piece_slice],
                source_offsets[:-1],
                source_offsets[1:],
            )
        if add_bos:
            output[0, offsets[:-1]] = self.library.bos_id()
        if add_eos:
            output[0, offsets[1:] - 1] = self.library.eos_id()
            output[1:, offsets[1:] - 1] = list(map(len, raw_texts))
        return [pa.ListArray.from_arrays(offsets, values) for values in output]

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids. Null ids are skipped and null lists decode to empty strings."""
        rows = (
            row.values.drop_null().to_numpy() if row.is_valid else () for row in ids
        )
        return pa.array(
            [self.library.decode(row) if len(row) else "" for row in rows], pa.string()
        )

    def _segment(self, words: list[str]) -> pa.ListArray:
        """Segment each word into pieces, returning their ids and normalised byte lengths."""
        encoded = pa.array(
            self.segmenter.encode(words, num_threads=1), pa.list_(pa.int32())
        )
        offsets = encoded.offsets.to_numpy()
        ids = encoded.values.to_numpy()
        sizes = self.sizes[ids]
        # An unknown piece takes the length of its surface form.
        unk_positions = np.flatnonzero(ids == self.segmenter.unk_id())
        for word_idx in np.unique(
            offsets.searchsorted(unk_positions, side="right") - 1
        ):
            surface_forms = self.segmenter.encode_as_pieces(words[word_idx])
            sizes[offsets[word_idx] : offsets[word_idx + 1]] = list(
                map(_size, surface_forms)
            )
        pieces = pa.StructArray.from_arrays([ids, sizes], ["id", "size"])
        return pa.ListArray.from_arrays(offsets, pieces)


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a SentencePiece model. The file only needs to exist on the driver.

    Pieces must treat whitespace as a word prefix and never cross word boundaries, which matches
    the library's default training settings.
    """
    model = ModelProto.FromString(Path(path).read_bytes())
    spec = model.normalizer_spec
    character_map = CharacterMap(spec.precompiled_charsmap)
    if not _supports_word_segmentation(model, character_map):
        raise ValueError(f"{path} has pieces that span words or bypass normalisation")
    no_op = NormalizerSpec(add_dummy_prefix=False, remove_extra_whitespaces=False)
    proto = ModelProto(
        pieces=model.pieces, trainer_spec=model.trainer_spec, normalizer_spec=no_op
    )
    sizes = [
        1 if entry.type == entry.BYTE else _size(entry.piece) for entry in model.pieces
    ]
    merges_delimiters = any(
        re.search(r"[a-z][,.]|.\n", entry.piece) for entry in model.pieces
    )
    return PieceModel(
        SentencePieceProcessor(model_proto=model.SerializeToString()),
        Normaliser(character_map, spec.add_dummy_prefix, spec.remove_extra_whitespaces),
        SentencePieceProcessor(model_proto=proto.SerializeToString()),
        np.array(sizes, np.int32),
        b"\n,." if model.trainer_spec.byte_fallback and not merges_delimiters else b"",
    )


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    *,
    add_bos: bool = False,
    add_eos: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and the parallel arrays ``ids``, ``begins`` and ``ends``.

    Ids match the library's output without sampling; empty or null text yields only the requested
    BOS/EOS ids. Spans are end-exclusive UTF-8 byte offsets into the original text. If a character
    expands to several pieces, the last gets its span and the rest get empty spans, as do BOS/EOS.
    ``round_trip`` also decodes the ids into a ``decoded`` column in the same pass.
    """
    fields = dict.fromkeys(("ids", "begins", "ends"), "array<int>")
    fields |= {"decoded": "string"} if round_trip else {}

    def encode_batch(texts: pa.StringArray) -> pa.StructArray:
        columns = model.encode(texts, add_bos, add_eos)
        if round_trip:
            columns.append(model.decode(columns[0]))
        return pa.StructArray.from_arrays(columns, list(fields))

    encoded = map_text_batches(encode_batch, ", ".join(map(" ".join, fields.items())))
    return documents.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return each row's ``doc_id`` and decoded ``text``, which is empty when ``ids`` is null."""

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return encoded.select("doc_id", decode(col("ids").cast("array<int>")).alias("text"))


def _size(piece: str) -> int:
    return len(piece.replace(SPACE_SYMBOL, " ").encode())


def _supports_word_segmentation(model: ModelProto, character_map: CharacterMap) -> bool:
    """Return whether normalising and then segmenting per word reproduces the library's ids."""
    symbols = (
        entry.piece.encode()
        for entry in model.pieces
        if entry.type == entry.USER_DEFINED
    )
    return (
        model.normalizer_spec.escape_whitespaces
        and not model.trainer_spec.treat_whitespace_as_suffix
        and not any(
            SPACE_SYMBOL in entry.piece.lstrip(SPACE_SYMBOL) for entry in model.pieces
        )
        and all(
            character_map.rewrite(np.frombuffer(symbol, np.uint8))[0].tobytes()
            == symbol
            for symbol in symbols
        )
    )
