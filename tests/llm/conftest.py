"""Shared tokenizer fixtures for the corpus tests."""

import pytest

from rowsieve.llm import queries
from rowsieve.llm.pieces import PieceCodec
from rowsieve.llm.segments import (
    SegmentEncoder,
    load_byte_level_encoder,
    resolve_vocabulary_path,
)


@pytest.fixture(scope="session")
def encoder() -> SegmentEncoder:
    return load_byte_level_encoder(resolve_vocabulary_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def codec() -> PieceCodec:
    return PieceCodec(resolve_vocabulary_path(queries.PIECE_MODEL))
