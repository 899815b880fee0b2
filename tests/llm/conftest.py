import pytest

from ledgerloom.llm.queries import TOKENIZER_FILE
from ledgerloom.llm.vocabulary import load_tokenizer
from ledgerloom.session import ROWS_PER_SLICE_SETTING, temporary_settings


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer(TOKENIZER_FILE)


@pytest.fixture
def as_if_large(spark):
    """Force large-table query plans: disable auto-broadcast joins and split groups into slices."""
    settings = {
        ROWS_PER_SLICE_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield
