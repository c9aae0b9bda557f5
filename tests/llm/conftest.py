"""Shared document and tokenizer fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from rigbooks.llm import jobs
from rigbooks.llm.documents import read_corpus_table
from rigbooks.llm.word_tokens import WordTokenizer, resolve_tokenizer_path
from tests.llm.corpus import make_edge_case_documents


@pytest.fixture
def odd_docs(spark):
    return make_edge_case_documents(spark)


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    """Return the sample document texts, keyed by doc_id."""
    return dict(read_corpus_table(spark, sample_dir).select("doc_id", "text").collect())


@pytest.fixture(scope="session")
def word_tokenizer():
    return WordTokenizer(resolve_tokenizer_path(jobs.WORD_TOKENIZER))


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that maps a full text to token IDs using `tokenizers`."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
