"""Tokenizer and sample document fixtures shared by the LLM operator tests."""

import pytest
import tokenizers

from martwright.llm.tokenization import Tokenizer
from martwright.sources.raw import RawTables
from tests.tables import tuples


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Return a reference encoder that passes the full text directly to ``tokenizers``."""
    reference_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def small_sample_dir(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def small_sample(spark, small_sample_dir):
    return tuples(RawTables(spark, small_sample_dir)["documents"], "doc_id", "text")
