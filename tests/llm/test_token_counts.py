"""Document lengths in flat files against a plain loop, with documents that cross blocks."""

import numpy as np
import pytest

from tickwise.llm.token_counts import document_lengths


def plain(ids, end):
    out, start = [], 0
    for i, x in enumerate(ids):
        if x == end:
            out.append((len(out), start, i + 1 - start, True))
            start = i + 1
    return out + ([(len(out), start, len(ids) - start, False)] if start < len(ids) else [])


@pytest.mark.parametrize("width, mounted", [(2, True), (4, True), (2, False)])
def test_lengths_equal_plain_loop(spark, tmp_path, width, mounted):
    rng = np.random.default_rng(width)
    files = {"a": rng.integers(0, 40, 5000), "b": np.array([7]), "c": np.array([3]), "d": np.array([], int), "e": np.full(130, 7),
             "f": np.r_[np.zeros(700, int), 7, np.zeros(64, int)], "g": np.r_[np.zeros(63, int), 7]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(ids.astype(f"<u{width}").tobytes())
    folder = str(tmp_path)
    if not mounted:
        spark.conf.set("fs.viewfs.mounttable.flat.link./in", f"file://{tmp_path}")
        folder = "viewfs://flat/in"
    got = document_lengths(spark, folder, 7, width, block_tokens=64).collect()
    for name, ids in files.items():
        assert sorted(tuple(r)[1:] for r in got if r.path.endswith(f"/{name}")) == plain(ids.tolist(), 7), name


def test_file_over_two_gigabytes(spark, tmp_path):
    ends = [5, 1_100_000_000, 1_150_000_000]
    with open(tmp_path / "large", "wb") as file:  # zeros between the ends take no room on the disk
        for end in ends:
            file.seek(2 * end - 2)
            file.write(b"\7\0")
        file.truncate(2_400_000_000)
    got = sorted(tuple(r)[1:] for r in document_lengths(spark, str(tmp_path), 7).collect())
    assert got == [(0, 0, 5, True), (1, 5, ends[1] - 5, True), (2, ends[1], ends[2] - ends[1], True), (3, ends[2], 1_200_000_000 - ends[2], False)]
