import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sheetfold.llm.vocabulary import DEFAULT_TOKENIZER, get_tokenizer_path
from tests.llm.corpus import make_edge_case_corpus


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_edge_case_corpus(spark)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def sample_texts(larger_folder):
    """Sample document texts, keyed by ``doc_id``."""
    table = pq.read_table(f"{larger_folder}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER))
