"""Test the CLI end to end, from argument parsing to output tables."""

import json
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock, patch

import pytest

from airshed import cli
from airshed.jobs import dashboard, results
from airshed.model import LIMITS
from airshed.plans import streams_sql
from airshed.session import get_checkpoint_dir
from airshed.settings import Settings
from airshed.sources import inputs
from airshed.sources.topics import KafkaTopic, from_kafka_records
from tests.comparison import assert_matches_sql
from tests.rows import (
    START_TS,
    create_arrow_table,
    write_landing_file,
    response,
    collect_sorted_tuples,
)

TABLES = {
    "produce": "failed_polls",
    "produce-live": "live_failed_polls",
    "feeds-to-results": "live_insights",
    "archive": "raw_readings",
    "deduplicate": "clean_readings",
    "message-stats": "air_quality_stats",
    "backfill-stats": "air_quality_stats",
    "hourly-stats": "hourly_statistics",
    "current-conditions": "current_conditions",
    "window-results": "live_insights",
    "sliding-averages": "sliding_averages",
    "version-log": "window_versions",
    "closed-windows": "closed_windows",
    "all-consumers": "live_windows",
    "alerts": "alerts",
    "limit-breaches": "limit_breaches",
    "sessions": "reporting_sessions",
    "unusual-values": "unusual_values",
    "dashboard": "city_map",
    "feeds-to-dashboard": "pollutant_panel",
    "fold-stats": "retained_stats",
    "daily-report": "daily_report",
    "quarantine": "rejected_messages",
    "load-results": "air_quality_results",
    "load-averages": "window_averages",
    "update-averages": "window_averages",
    "load-current": "current_readings",
    "merge": "current_readings",
    "compact": "compacted_readings",
    "replay": "published",
    "rollup": "history",
    "forecast": "particle_forecasts",
    "risk": "exceedance_risks",
    "impute": "imputed_levels",
}


@pytest.mark.parametrize(
    "command", [name for name in cli.COMMANDS if not name.startswith("quer")]
)
def test_command_populates_output_table(spark, tiny_dir, tmp_path, command):
    job = cli.COMMANDS[command]
    is_producer = "feeds" in job.needs or command == "replay"
    topic = (
        tmp_path / "published"
        if is_producer
        else inputs.TOPIC_MESSAGES.path_in(tiny_dir)
    )
    options = {
        "store": [f"--store={tmp_path}"],
        "topic": [f"--topic={topic}"],
        "feeds": [
            f"--air={inputs.AIR_RESPONSES.path_in(tiny_dir)}",
            f"--weather={inputs.WEATHER_RESPONSES.path_in(tiny_dir)}",
        ],
        "readings": [f"--readings={inputs.READINGS.path_in(tiny_dir)}"],
        "rules": [f"--rules={inputs.LIMIT_RULES.path_in(tiny_dir)}"],
        "cities": [f"--cities={inputs.CITIES.path_in(tiny_dir)}"],
        "stats": [f"--stats={inputs.CITY_STATS.path_in(tiny_dir)}"],
        "retention": [
            f"--stats={inputs.CITY_STATS.path_in(tiny_dir)}",
            "--raw-hours=12",
        ],
        "start": ["--start=oldest"],
        "lateness": ["--late-seconds=7200"],
        "limits": ["--limit=aqi=3"],
    }
    if command == "backfill-stats":
        path_args = options["topic"] + options["store"]
        cli.main(["message-stats", "--once", "--start=newest", *path_args])
    once_args = [] if job.every is None else ["--once"]
    cli.main(
        [
            command,
            *once_args,
            *(option for group in job.needs for option in options[group]),
        ]
    )
    assert spark.read.parquet(str(tmp_path / TABLES[command])).count() > 0


def test_city_map_uses_builtin_city_coordinates(store, tmp_path):
    bodies = {
        "air": {"list": [{"main": {"aqi": 4}}]},
        "weather": {"main": {"temp": 31}},
    }
    for feed, body in bodies.items():
        write_landing_file(
            create_arrow_table(
                inputs.AIR_RESPONSES, [response(1, "Fès", START_TS, body)]
            ),
            tmp_path / feed,
        )
    options = [
        f"--{name}={tmp_path / name}" for name in ("air", "weather", "topic", "store")
    ]
    cli.main(["feeds-to-dashboard", *options])
    map_rows = collect_sorted_tuples(
        store.read(dashboard.CITY_MAP), "city", "lat", "lon", "aqi_mean"
    )
    assert map_rows == [("Fès", 34.0181, -5.0078, 4.0)]


def test_batch_jobs_accept_streamed_archive_and_reject_wrong_schema(
    spark, store, tiny_dir
):
    topic = inputs.TOPIC_MESSAGES.path_in(tiny_dir)
    root = store.root.path
    cli.main(["archive", "--once", f"--topic={topic}", f"--store={root}"])
    cli.main(["load-results", f"--readings={root}/raw_readings", f"--store={root}"])
    expected_sql = (
        f"FROM ({streams_sql.STREAM_WINDOW_RESULTS}) WHERE length(city) <= 50"
    )
    assert_matches_sql(
        store.read(results.RESULTS).drop("window_date"), expected_sql, tiny_dir
    )
    with pytest.raises(ValueError, match="no table of readings: it lacks .*aqi"):
        cli.main(["load-results", f"--readings={topic}", f"--store={root}"])


def test_dashboard_refreshes_every_minute_until_interrupted(spark, tiny_dir, tmp_path):
    options = [f"--stats={inputs.CITY_STATS.path_in(tiny_dir)}", f"--store={tmp_path}"]
    with patch.object(cli, "time") as mock_time, pytest.raises(KeyboardInterrupt):
        mock_time.monotonic.side_effect = [0, 5, 60, 130]
        mock_time.sleep.side_effect = [None, KeyboardInterrupt]
        cli.main(["dashboard", *options])
    assert [call.args for call in mock_time.sleep.call_args_list] == [(55,), (0,)]


def test_query_writes_output_and_rejects_unknown_name(spark, tiny_dir, tmp_path):
    cli.main(
        ["query", "peak_hours", f"--data-dir={tiny_dir}", f"--output={tmp_path}/out"]
    )
    assert "peak_rank" in spark.read.parquet(f"{tmp_path}/out").columns
    with pytest.raises(SystemExit, match="choose from .*peak_hours"):
        cli.main(["query", "peak_days", f"--data-dir={tiny_dir}"])


def test_queries_are_listed_with_descriptions(capsys):
    cli.main(["queries"])
    listing = capsys.readouterr().out
    for name, query in cli.get_builtin_queries().items():
        assert f"{name}\n    {query.__doc__.splitlines()[0]}\n" in listing


def test_limit_option_overrides_known_measures_only(capsys):
    command = ["load-results", "--readings=x", "--store=y"]
    settings = Settings(cli.build_parser().parse_args([*command, "--limit=aqi=3.5"]))
    assert settings.limits == LIMITS | {"aqi": 3.5}
    with pytest.raises(SystemExit):
        cli.main([*command, "--limit=nh3=1"])
    assert "nh3 is not one of" in capsys.readouterr().err


def test_kafka_url_is_parsed_into_connector_options():
    arguments = [
        "archive",
        "--store=x",
        "--topic=kafka://a:1,b:2/air",
        "--kafka-option=k=v=w",
    ]
    topic = Settings(cli.build_parser().parse_args(arguments)).topic
    assert topic == KafkaTopic("a:1,b:2", "air", {"k": "v=w"})
    session = MagicMock()
    with patch("airshed.sources.topics.from_kafka_records"):
        topic.stream(session)
    expected = {"subscribe": "air", "kafka.bootstrap.servers": "a:1,b:2", "k": "v=w"}
    session.readStream.option.assert_called_once_with("startingOffsets", "earliest")
    session.readStream.option().format("kafka").options.assert_called_once_with(
        **expected
    )


def test_kafka_end_offsets_separate_backfill_from_stream():
    session = MagicMock()
    topic = KafkaTopic("a:1", "air")
    kafka = session._jvm.org.apache.kafka
    kafka.common.TopicPartition = lambda name, partition: (name, partition)
    consumer = kafka.clients.consumer.KafkaConsumer()
    consumer.partitionsFor.return_value = [
        SimpleNamespace(partition=lambda n=n: n) for n in (1, 0)
    ]
    consumer.endOffsets.return_value = {("air", 0): 7, ("air", 1): 0}
    end_offsets = topic.end(session)
    assert json.loads(end_offsets) == {"air": {"0": 7, "1": 0}}
    assert topic.before(end_offsets).options == {"endingOffsets": end_offsets}
    assert topic.after(end_offsets).options == {"startingOffsets": end_offsets}


def test_kafka_records_get_unique_ids_and_topic_schema(spark):
    records_df = spark.range(600).selectExpr(
        "int(id % 300) AS partition",
        "id div 300 AS offset",
        "now() AS timestamp",
        "X'00' AS value",
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == list(inputs.TOPIC_MESSAGES.columns.items())
    assert messages_df.select("message_id").distinct().count() == 600


def stub_session_without_checkpoint_dir(master: str):
    context = MagicMock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf={})


def test_checkpoint_dir_defaults_to_temp_dir_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(get_checkpoint_dir(stub_session_without_checkpoint_dir("local[2]"))).parent
        == tmp_path
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(stub_session_without_checkpoint_dir("yarn"))
