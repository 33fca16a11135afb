import pytest
import tiktoken

from fitmill.llm.queries import load_corpus_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_corpus_vocabulary()


@pytest.fixture(scope="session")
def library_encoding(vocabulary):
    """Return a tiktoken encoding of the same vocabulary as an independent reference."""
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(params=["spark", "salting_spark"])
def either_spark(request):
    """Run the test once with small lookups broadcast and once using the join path for large inputs."""
    return request.getfixturevalue(request.param)
