import json
from argparse import Namespace

import pytest

from clickloom import cli
from tests.test_exports import HEADER, LINE


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_job(job: str, **options) -> dict:
        cli.main(
            [
                job,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return json.loads(capsys.readouterr().out)

    return run_job


@pytest.fixture
def exports(tmp_path):
    lines = [
        HEADER,
        LINE,
        LINE.replace("view", "purchase"),
        LINE.replace("s1", "s2"),
        "cut,off",
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    return tmp_path / "export.csv"


def test_end_to_end_from_csv_export_to_dashboard(run, exports, tiny, tmp_path):
    topic, log = tmp_path / "topic", tmp_path / "log"
    assert run("publish", exports=exports, topic=topic, log=log) == {"sent": 3}
    assert run(
        "score",
        topic=topic,
        models=tiny,
        log=log,
        state=tmp_path / "state",
        until="ended",
    ) == {"rows": 2}
    metrics = run("dashboard", log=log, payload=tmp_path / "payload.json")
    assert (metrics["total_sessions"], metrics["total_purchases"]) == (2, 1)
    live_options = {
        "log": log,
        "payload": tmp_path / "live.json",
        "state": tmp_path / "dashboard",
    }
    assert run("live-dashboard", **live_options) == metrics
    assert (
        live_options["payload"].read_text() == (tmp_path / "payload.json").read_text()
    )
    replay_metrics = run("replay", exports=exports, models=tiny, log=log)
    assert (replay_metrics["total_events"], replay_metrics["avg_buy_prob"]) == (
        2,
        metrics["avg_buy_prob"],
    )
    # Replayed rows are timestamped with event time, which is far behind wall-clock time.
    # The purchase and a view share an event time, and the tie-break orders the view last.
    idle_metrics = metrics | {
        "total_purchases": 0,
        "recent_views": 0,
        "recent_purchases": 0,
    }
    assert run(
        "dashboard", log=log, payload=tmp_path / "payload.json"
    ) == idle_metrics | {"recent_views": 2}
    assert (
        run("dashboard", log=log, payload=tmp_path / "payload.json", as_of="now")
        == idle_metrics
    )
    assert run("live-dashboard", **live_options, as_of="now") == idle_metrics


def test_downstream_jobs_consume_loaded_events(run, exports, tmp_path):
    assert run("validate", exports=exports, output=tmp_path / "findings") == {
        "files": 1,
        "unusable": 0,
        "rejected": 1,
    }
    assert run("load", exports=exports, output=tmp_path / "loaded") == {
        "events": 3,
        "quarantined": 1,
    }
    events_path = tmp_path / "loaded" / "table=events"
    assert run(
        "merge-features", events=events_path, output=tmp_path / "features", batch=0
    ) == {"inserted": 2}
    assert run(
        "refresh-profiles",
        events=events_path,
        output=tmp_path / "users",
        cutoff="2019-10-02",
    ) == {"new": 1}


def test_prototype_trains_from_exports_and_loaded_events_in_line_order(
    spark, run, tmp_path
):
    (tmp_path / "export.csv").write_text(
        f"{HEADER}\n{LINE.replace('view', 'purchase')}"
    )
    report = run(
        "train",
        exports=tmp_path / "export.csv",
        features="prototype",
        models=tmp_path / "models",
    )
    assert (report["sessions"], report["purchase_rate"]) == (1, 1)
    run("load", exports=tmp_path / "export.csv", output=tmp_path / "loaded")
    options = Namespace(
        exports=None, events=f"{tmp_path}/loaded/table=events", features="prototype"
    )
    assert cli._build_training_table(spark, options).features.first().n == 0


def test_metric_store_is_seeded_only_once(run, tiny, tmp_path):
    inputs = {
        "updates": f"{tiny}/metric_updates.parquet",
        "initial": f"{tiny}/metric_store.parquet",
    }
    first, second = (
        run("merge-metrics", **inputs, store=tmp_path / "s", output=tmp_path / "o")
        for _ in range(2)
    )
    assert second == {
        "kept": first["kept"],
        "updated": first["updated"] + first["inserted"],
    }


def test_train_requires_exactly_one_input(run):
    for inputs in ({}, {"exports": "a", "events": "b"}):
        with pytest.raises(SystemExit):
            run("train", models="m", **inputs)
