import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from tests.brute_force.data import SampleDataset
from tests.llm.corpus import make_edge_case_tables
from wakeline.llm.queries import corpus_tokenizer
from wakeline.llm.vocabulary import read_vocabulary

# The pre-tokenization regex as published with the vocabulary.
PUBLISHED_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def tokenizer():
    return corpus_tokenizer()


@pytest.fixture(scope="session")
def tiktoken_ids():
    """Return a function that encodes text to token ids with tiktoken, treating null as empty."""
    ranks = {
        token: rank
        for rank, token in enumerate(read_vocabulary("byte_bpe_50k.tiktoken"))
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=PUBLISHED_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def _write_dataset(tables: dict[str, pa.Table], folder) -> SampleDataset:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return SampleDataset(folder)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Edge-case corpus tables with many nulls, empty and very long texts, duplicates and ties."""
    return _write_dataset(
        make_edge_case_tables(), tmp_path_factory.mktemp("odd-corpus")
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return _write_dataset(
        {name: table[:0] for name, table in make_edge_case_tables().items()},
        tmp_path_factory.mktemp("empty-corpus"),
    )
