import random
from collections import Counter
from functools import cache

import pyarrow.parquet as pq
import pytest

from deedwatch.llm.sharding import with_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text


def optimal_max_shard_size(sizes, n_shards):
    @cache
    def minimize_max_size(start, remaining_shards):
        if remaining_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:split]), minimize_max_size(split, remaining_shards - 1))
            for split in range(start + 1, len(sizes) + 1)
        )

    return minimize_max_size(0, n_shards)


@pytest.mark.parametrize(
    "n_shards, n_copies, page_bytes",
    [(8, 3, 300), (3, 60, 2**19), (1, 1, 300), (200, 1, 2**19)],
)
def test_contiguous_sharding_minimizes_max_shard_size(
    spark, as_if_large, n_shards, n_copies, page_bytes
):
    rng = random.Random(n_shards)
    texts = [
        *EDGE_CASE_TEXTS,
        *[random_text(rng, 50)] * n_copies,
        *(random_text(rng, rng.randrange(90)) for _ in range(80)),
    ]
    rng.shuffle(texts)
    rows = (
        with_shards(documents(spark, texts), n_shards, page_bytes=page_bytes)
        .orderBy("shard", "slot")
        .collect()
    )

    texts, group_sizes, shard_sizes = (
        [text or "" for text in texts],
        Counter(),
        Counter(),
    )
    for row in rows:
        group_sizes[texts[row.doc_id]] += len(texts[row.doc_id].encode()) + 1
        shard_sizes[row.shard] += len(texts[row.doc_id].encode()) + 1
    assert [row.doc_id for row in rows] == sorted(
        range(len(texts)), key=lambda doc_id: texts.index(texts[doc_id])
    )
    assert len({(row.text or "", row.shard) for row in rows}) == len(group_sizes)
    rows_per_shard = Counter(row.shard for row in rows)
    assert [row.slot for row in rows] == [
        slot for count in rows_per_shard.values() for slot in range(count)
    ]
    assert max(shard_sizes) < n_shards
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        tuple(group_sizes.values()), n_shards
    )


def test_write_shards_preserves_document_order(spark, tmp_path):
    texts = [f"text {doc_id:02}" for doc_id in range(12)]
    write_shards(documents(spark, texts), str(tmp_path / "shards"), 3)
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert [
            text for file in files for text in pq.read_table(file)["text"].to_pylist()
        ] == texts[4 * shard :][:4]
