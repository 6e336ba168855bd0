import pytest
from tokenizers import Tokenizer

from tacklewise.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins to get the query plans used for large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that runs ``tokenizers`` on whole texts and appends an EOS id to each."""

    def encode(
        tokenizer_name: str, texts: dict[int, str], end_id: int
    ) -> dict[int, list[int]]:
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
        tokenizer.encode_special_tokens = True
        return {
            doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
            for doc_id, text in texts.items()
        }

    return encode
