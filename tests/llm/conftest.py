import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def documents(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
