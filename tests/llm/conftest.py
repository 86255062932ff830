import os

import pytest
from tokenizers import Tokenizer

from railmill.llm.tokens import DEFAULT_TOKENIZER
from tests.support import settings


@pytest.fixture(scope="module", autouse=True)
def several_tasks_and_batches(spark):
    """Split small tables across multiple tasks and Arrow batches to mimic large inputs."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes a full text to token IDs using the tokenizer directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
