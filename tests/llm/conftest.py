import pytest

from heartwood.llm import batches, corpus_sample, parcels


@pytest.fixture(scope="session")
def spark(spark):
    """Create a session with low parallelism, since these tests run many Python stages over only a few rows each."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    return session


@pytest.fixture
def as_if_huge_corpus(monkeypatch):
    """Lower the size thresholds so that a small corpus exercises the code paths for very large ones.

    These cover chunking, sharding, bucketing, multi-stage shuffles, rare words and hot keys.
    """
    monkeypatch.setattr(batches, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(parcels, "SHARD_BYTES", 2500)
    monkeypatch.setattr(parcels, "MIN_SHARD_BYTES", 10_000)
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    monkeypatch.setattr(parcels, "MAX_PILES", 2)
    monkeypatch.setattr(parcels, "PILE_VALUES", 2000)
    monkeypatch.setattr(corpus_sample, "CODEBOOK_WORDS", 40)
