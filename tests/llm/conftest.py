from __future__ import annotations

import pytest
import tiktoken

from fieldlake.llm.fragments import SPLIT_PATTERN
from fieldlake.llm.jobs import RANK_FILE
from fieldlake.llm.vocabulary import read_ranks, vocabulary_file


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks(vocabulary_file(RANK_FILE))


@pytest.fixture(scope="session")
def plain_encoder(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
