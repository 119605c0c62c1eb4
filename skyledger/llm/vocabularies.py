"""Tokenizer file readers. Files are read on the driver only; tasks receive the parsed result."""

import base64
import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

# Enum values from SentencePiece's published model format: model types and piece types.
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
SPACE_MARK = "▁"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a byte-level BPE vocabulary in tiktoken format as a token-to-id mapping."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece model data for encoding and decoding, with space markers replaced by spaces."""

    pieces: dict[str, tuple[int, float]]
    spellings: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    is_bpe: bool
    adds_space: bool
    rewrites_text: bool
    serialized: bytes


def read_piece_model(path: str) -> PieceModel:
    """Read a unigram or BPE model. Models with user-defined or unused pieces are rejected."""
    serialized = Path(path).read_bytes()
    model = _fields(serialized)
    trainer_spec, normalizer_spec = (
        _fields(b"".join(model[field])) for field in (2, 3)
    )
    model_type = _last(trainer_spec[3], _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE) or _last(trainer_spec[24], False):
        raise ValueError(
            f"{path} is no unigram or BPE model that puts spaces before words"
        )

    pieces = {}
    piece_bytes = []
    byte_ids = {}
    unknown_id = 0
    for piece_id, entry in enumerate(map(_fields, model[1])):
        text = _last(entry[1], b"").decode().replace(SPACE_MARK, " ")
        piece_type = _last(entry[3], _NORMAL)
        if piece_type == _NORMAL:
            pieces[text] = (piece_id, *struct.unpack("<f", _last(entry[2], bytes(4))))
            piece_bytes.append(text.encode())
        elif piece_type == _BYTE:
            piece_bytes.append(bytes.fromhex(text[3:5]))
            byte_ids[piece_bytes[-1]] = piece_id
        elif piece_type == _UNKNOWN:
            piece_bytes.append(" ⁇ ".encode())
            unknown_id = piece_id
        elif piece_type == _CONTROL:
            piece_bytes.append(b"")
        else:
            raise ValueError(
                f"{path} has user-defined or unused pieces, such as {text!r}"
            )
    return PieceModel(
        pieces,
        piece_bytes,
        [piece_id for _, piece_id in sorted(byte_ids.items())],
        unknown_id,
        is_bpe=model_type == _BPE,
        adds_space=bool(_last(normalizer_spec[3], True)),
        rewrites_text=bool(
            _last(normalizer_spec[2], b"") or _last(normalizer_spec[4], True)
        ),
        serialized=serialized,
    )


def _last(values: list, default):
    return values[-1] if values else default


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, pos = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[pos : pos + size])
            pos += size
    return fields
