"""Streams split into several files and batches, stopped and resumed, equal the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest

from affinis.operators import affinity as sim
from affinis.streaming.ranking import RankingUpkeep
from tests.helpers import rows_of

TABLES = ("app_runs", "ad_show", "ad_click", "ad_install")


def split_table(src, dst, parts):
    table = pq.read_table(src)
    os.makedirs(dst)
    step = -(-table.num_rows // parts)
    for k in range(parts):
        pq.write_table(table.slice(k * step, step), os.path.join(dst, f"part-{k:03d}.parquet"))


@pytest.fixture(scope="module")
def split_sources(data_root, tmp_path_factory):
    folder = os.path.join(data_root, "sf0.001")
    out = tmp_path_factory.mktemp("streams")
    sources = {}
    for name in TABLES:
        sources[name] = str(out / name)
        split_table(os.path.join(folder, f"{name}.parquet"), sources[name], 4)
    return folder, sources


def staged(sources, tmp_path, name, keep):
    """A copy of one source folder holding only its first ``keep`` files."""
    staged_dir = tmp_path / f"staged_{name}"
    staged_dir.mkdir()
    for f in sorted(os.listdir(sources[name]))[:keep]:
        os.link(os.path.join(sources[name], f), staged_dir / f)
    return staged_dir


def test_ranking_follows_every_batch_and_counts_a_replay_once(spark, tmp_path):
    # Made up: users grow past the bounds, repeat rows, and one batch comes again after it stopped half-way.
    rows = [[(None if k % 9 == 0 else f"u{k * (b + 3) % 11}", f"i{k * k % 7}", k % 4) for k in range(25)] for b in range(4)]
    batches = [spark.createDataFrame(r, "user_id string, item_id string, t long") for r in rows]
    upkeep = RankingUpkeep(spark, str(tmp_path), 1, 9, 9)
    upkeep.entries.add(sim.interaction_entries(batches[0]), 0)
    seen = None
    for epoch, batch in enumerate(batches):
        seen = batch if seen is None else seen.unionByName(batch)
        for _ in range(2):
            upkeep.update(sim.interaction_entries(batch), epoch)
        expected = rows_of(sim.cooccurrence_rank(seen, above=1, below=9, cap=9))
        assert rows_of(upkeep.ranking.current()) == expected
        if epoch == 1:
            assert expected
            upkeep.compact(epoch)
