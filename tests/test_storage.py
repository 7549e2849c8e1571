"""Tests for stored tables, exports and scratch space."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import raise_error

from nextshelf.errors import MissingTableError
from nextshelf.session import TUNING_CONF, tuned
from nextshelf.sources import tables
from nextshelf.sources.csv_exports import CsvExport
from nextshelf.sources.scratch import materialize, scratch_folder, scratch_scope
from nextshelf.sources.tables import Table
from tests.support import get_file_mtimes, collect_sorted_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, "key int, value string").coalesce(
        1
    )


def test_failed_write_leaves_table_unchanged(folder, frame):
    table = Table(folder)
    with pytest.raises(MissingTableError):
        table.read()
    snapshot = table.replace(frame((1, "a"))).read()
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            frame((2, "b")).withColumn(
                "value", raise_error("disk on fire").cast("string")
            )
        )
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    assert collect_sorted_rows(table.replace(frame((3, "c"))).read()) == [(3, "c")]
    assert collect_sorted_rows(snapshot) == [(1, "a")]


@pytest.mark.parametrize("partition_by, share", [((), 0), (("value",), 0), ((), 100)])
def test_appends_and_upserts_match_reference_across_compactions(
    folder, frame, monkeypatch, partition_by, share
):
    monkeypatch.setattr(tables, "REWRITE_SHARE", share)
    monkeypatch.setattr(tables, "MAX_VERSIONS", 4)
    rng, table, expected = (
        Random(3),
        Table(folder, ["key"], partition_by),
        [(key, "a") for key in range(8)],
    )
    base_folder = table.replace(frame(*expected)).live_folders()[0]
    for batch in range(9):
        rows = [
            (rng.randrange(5), rng.choice(["a", "b", None]))
            for _ in range(batch % 4 * 2)
        ]
        if batch % 3 == 1:
            table.append(frame(*rows), batch)
        else:
            deleted_key = rng.randrange(5)
            table.upsert(frame(*rows), frame((deleted_key, None)), batch)
            expected = [
                row
                for row in expected
                if row[0] != deleted_key and row[0] not in dict(rows)
            ]
        expected += rows
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            frame(*expected)
        )
        assert len(table.live_folders()) < 4
    assert (base_folder in table.live_folders()) == (share > 0)


def test_empty_change_adds_no_version(folder, frame):
    table = (
        Table(folder, ["key"])
        .replace(frame((1, "a")))
        .append(frame(), batch=1)
        .upsert(frame(), batch=2)
    )
    assert len(table.live_folders()) == 1 and table.holds(2)


def test_replayed_batch_writes_nothing(folder, frame):
    table = (
        Table(folder, ["key"])
        .append(frame((1, "a")), batch=1)
        .append(frame((2, "b")), batch=2)
    )
    mtimes = get_file_mtimes(folder.path)
    table.append(frame((1, "a")), batch=1).upsert(frame((2, "c")), batch=2).replace(
        frame(), batch=2
    )
    assert get_file_mtimes(folder.path) == mtimes


def test_append_rejects_schema_mismatch(folder, frame):
    with pytest.raises(ValueError):
        Table(folder).replace(frame((1, "a"))).append(frame((2, "b")).drop("value"))


def test_csv_round_trips_arbitrary_text_and_overwrites_previous_export(spark, folder):
    # Synthetic edge cases for CSV quoting, escaping and encoding.
    fragments = ['"', ",", "\\", "\n", "\r", "\r\n", " ", "\t", "#", "'"]
    fragments += ["ก้", "é", "\ufeff", "\0", "null", "😀"]
    rng = Random(0)
    texts = [
        None,
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(2000)),
    ]
    rows = [
        (row_id, text, text, row_id % 3)
        for row_id, text in enumerate([*texts, "long " * 5000])
    ]
    export = CsvExport(folder, "id int, inner string, last string, part int", "part")
    export.write(spark.createDataFrame([(-1, "earlier", "export", 7)], export.schema))
    assert (
        collect_sorted_rows(
            export.write(spark.createDataFrame(rows, export.schema)).read()
        )
        == rows
    )
    assert {file.parent.name for file in Path(folder.path).rglob("*.csv")} == {
        "part=0",
        "part=1",
        "part=2",
    }
    assert [name for name in folder.names() if "=" in name] == [
        "part=0",
        "part=1",
        "part=2",
    ]


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_folder(spark).path.startswith(checkpoint_dir)
    with scratch_scope(spark):
        files = [
            Path(file.removeprefix("file:"))
            for file in materialize(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_tuning_respects_session_overrides_and_restores_config(spark):
    overridden_key, *other_keys = TUNING_CONF
    spark.conf.set(overridden_key, "false")
    with tuned(spark):
        assert {key: spark.conf.get(key) for key in TUNING_CONF} == TUNING_CONF | {
            overridden_key: "false"
        }
    assert [spark.conf.get(key, None) for key in TUNING_CONF] == ["false"] + [
        None
    ] * len(other_keys)
    spark.conf.unset(overridden_key)
