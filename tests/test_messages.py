"""Test message decoding against Python's JSON parser. All payloads are synthetic."""

import json
import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airshed.model import POLLUTANTS, READING_COLUMNS
from airshed.operators import feeds
from airshed.operators.messages import decode
from airshed.operators.topic_profile import field_inventory, summarise_staleness
from airshed.sources.inputs import AIR_RESPONSES, TOPIC_MESSAGES
from tests.rows import (
    START_TS,
    create_input_df,
    epoch_to_datetime,
    payload,
    response,
    collect_sorted_tuples,
)

VALID_PAYLOAD = payload(
    "A", START_TS, temperature=20, aqi=2, co=1.5, no2=2, o3=3, so2=4, pm2_5=5, pm10=6e1
)

# Synthetic payloads, most of them deliberately corrupted.
EDGE_CASES = [
    VALID_PAYLOAD,
    b" \n" + VALID_PAYLOAD + b"\r\n\t",
    VALID_PAYLOAD + b" x",
    VALID_PAYLOAD + VALID_PAYLOAD,
    VALID_PAYLOAD + b"," + VALID_PAYLOAD,
    VALID_PAYLOAD + b"}",
    VALID_PAYLOAD + b"]}",
    VALID_PAYLOAD + b'],"x":[1',
    VALID_PAYLOAD + b'],"complete":true} junk',
    VALID_PAYLOAD.replace(
        b'"A"', b'"A", "deep": ' + b'{"a": ' * 1200 + b"1" + b"}" * 1200
    ),
    VALID_PAYLOAD.replace(b": 20", b": " + b"[" * 5000 + b"]" * 5000),
    b"[" + VALID_PAYLOAD + b"]",
    b"\xef\xbb\xbf" + VALID_PAYLOAD,
    VALID_PAYLOAD.replace(b'"A"', b'"\xff"'),
    VALID_PAYLOAD.replace(b'"', b"'"),
    VALID_PAYLOAD.replace(b"20", b"NaN", 1),
    VALID_PAYLOAD.replace(b": 20", b': "NaN"'),
    VALID_PAYLOAD.replace(b": 20", b': ""'),
    VALID_PAYLOAD.replace(b": 20", b": 020"),
    VALID_PAYLOAD.replace(b": 20", b": 123456789012345678901234567890"),
    VALID_PAYLOAD.replace(b'"aqi": 2', b'"aqi": 2.0'),
    VALID_PAYLOAD.replace(b'"aqi": 2', b'"aqi": 2e0'),
    VALID_PAYLOAD.replace(b'"aqi": 2', b'"aqi": 3000000000'),
    VALID_PAYLOAD.replace(b'"aqi": 2', b'"aqi": tru'),
    VALID_PAYLOAD.replace(b'"aqi": 2', b'"aqi": 2, "aqi": 3'),
    VALID_PAYLOAD.replace(b'"aqi": 2', b'"aqi": 2, "aqi": "3"'),
    VALID_PAYLOAD.replace(b'"aqi": 2', b'"aqi": "2", "aqi": 3'),
    VALID_PAYLOAD.replace(b'"aqi": 2', b'"aqi": 2, "aqi": null'),
    VALID_PAYLOAD.replace(b'{"aqi": 2}', b'[{"aqi": 2}]'),
    VALID_PAYLOAD.replace(b'{"aqi": 2}', b'{"aqi": 2}, "main": {}'),
    VALID_PAYLOAD.replace(b'{"aqi": 2}', b'{"aqi": 2}, "main": 5'),
    VALID_PAYLOAD.replace(b"city", b"City"),
    VALID_PAYLOAD.replace(b"city", rb"\u0063ity"),
    VALID_PAYLOAD.replace(b'"A"', json.dumps(' é"/😀').encode()),
    VALID_PAYLOAD.replace(b'"A"', b'"tab\there"'),
    VALID_PAYLOAD.replace(
        b'"A"', b'"", "flawed": "x", "complete": false, "pad": "' + b"x" * 40_000 + b'"'
    ),
    b'{"city": "A", "timestamp": 1,}',
    b'{"city": "A", "timestamp": 1, "air_quality": "none"}',
    b'{"city": "A", "timestamp": "1"}',
    b'{"city": "A", "timestamp": 1.0}',
    b"{}",
    b"null",
    b'"text"',
    b" ",
    b"",
    None,
]


def create_messages_df(spark, payloads):
    rows = [
        {
            "message_id": message_id,
            "received_at": epoch_to_datetime(message_id),
            "payload": body,
        }
        for message_id, body in enumerate(payloads)
    ]
    return create_input_df(spark, TOPIC_MESSAGES, rows)


def reference_decode(body):
    def get_field(path, allowed_types):
        node = document
        for key in path.split("."):
            node = node.get(key) if isinstance(node, dict) else None
        return node if type(node) in allowed_types else None

    def get_double(path):
        number = get_field(path, (int, float))
        return None if number is None else float(number)

    try:
        document = json.loads((body or b"").decode(), parse_constant=int)
    except ValueError:
        document = None
    city = get_field("city", [str])
    ts = get_field("timestamp", [int])
    aqi = get_field("air_quality.main.aqi", [int])
    rejection_reasons = {
        "empty": not body,
        "malformed": not isinstance(document, dict),
        "no_city": city is None,
        "no_timestamp": ts is None,
    }
    return (
        city,
        ts,
        get_double("temperature"),
        aqi if aqi is not None and -(2**31) <= aqi < 2**31 else None,
        *[get_double(f"air_quality.components.{name}") for name in POLLUTANTS],
        next(
            (reason for reason, applies in rejection_reasons.items() if applies), None
        ),
    )


def assert_decoding_matches_reference(spark, payloads):
    decoded = collect_sorted_tuples(
        decode(create_messages_df(spark, payloads)),
        "message_id",
        *READING_COLUMNS,
        "reason",
    )
    assert len(decoded) == len(payloads)
    for body, row in zip(payloads, decoded):
        assert row[1:] == reference_decode(body), body


def test_edge_cases(spark):
    assert_decoding_matches_reference(spark, EDGE_CASES)


def test_all_truncations_and_single_byte_deletions(spark):
    truncations = [VALID_PAYLOAD[:end] for end in range(len(VALID_PAYLOAD))]
    deletions = [
        VALID_PAYLOAD[:offset] + VALID_PAYLOAD[offset + 1 :]
        for offset in range(len(VALID_PAYLOAD))
    ]
    assert_decoding_matches_reference(spark, truncations + deletions)


def generate_payloads_with_suffixes(count):
    rng = random.Random(0)
    fragments = [*b'] [ } { , " "x": 1 {} ],"x":[ ]}'.split(), b" ", VALID_PAYLOAD]
    suffixes = (
        b"".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(count)
    )
    return [
        rng.choice([VALID_PAYLOAD, VALID_PAYLOAD.replace(b": 20", b": []"), b""])
        + suffix
        for suffix in suffixes
    ]


def test_rejects_trailing_content_after_json_object(spark):
    assert_decoding_matches_reference(spark, generate_payloads_with_suffixes(5000))


@pytest.mark.parametrize(
    ("element", "is_object"),
    [
        ("%s", True),
        (json.dumps("%s"), False),
        (json.dumps(" %s"), False),
    ],
)
def test_json_encoded_string_in_array_is_not_parsed_as_object(
    spark, element, is_object
):
    def create_responses_df(key, entry):
        text = json.dumps(entry) if is_object else json.dumps(json.dumps(entry))[1:-1]
        body = f'{{"note": "\\n", "{key}": [ {element % text}, "{{}}"]}}'
        return create_input_df(spark, AIR_RESPONSES, [response(1, "A", START_TS, body)])

    air_df = create_responses_df("list", {"main": {"aqi": 3}})
    weather_df = create_responses_df("weather", {"main": "Rain"})
    measurements = collect_sorted_tuples(
        feeds.get_poll_measurements(air_df, weather_df), "aqi", "sky"
    )
    assert measurements == [(3, "Rain") if is_object else (None, None)]
    message = json.loads(
        feeds.build_poll_messages(feeds.join_feed_responses(air_df, weather_df))
        .first()
        .payload
    )
    assert message["air_quality"] == ({"main": {"aqi": 3}} if is_object else None)


NUMBERS = st.integers(-(10**20), 10**20) | st.floats(
    allow_nan=False, allow_infinity=False
)
ANY_JSON = st.recursive(
    st.none() | st.booleans() | NUMBERS | st.text(max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.text(max_size=2), children),
    max_leaves=3,
)


def optional_fields_strategy(**fields):
    return st.fixed_dictionaries({}, optional=fields)


MESSAGES = optional_fields_strategy(
    city=st.none() | st.text(max_size=5),
    timestamp=st.integers(0, 4_000_000_000) | st.floats(0, 1e9) | st.text(max_size=3),
    temperature=NUMBERS | ANY_JSON,
    air_quality=optional_fields_strategy(
        main=optional_fields_strategy(aqi=st.integers(0, 6) | ANY_JSON) | ANY_JSON,
        components=optional_fields_strategy(
            co=NUMBERS, o3=NUMBERS | ANY_JSON, pm10=NUMBERS, nh3=ANY_JSON
        ),
    ),
)


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(MESSAGES, min_size=30, max_size=40), st.booleans())
def test_generated_messages(spark, documents, ensure_ascii):
    payloads = [
        json.dumps(document, ensure_ascii=ensure_ascii).encode()
        for document in documents
    ]
    assert_decoding_matches_reference(spark, payloads)


@pytest.mark.parametrize("ts", [START_TS * 1000, 2**63 - 1, -(2**62)])
def test_rejects_out_of_range_timestamp(spark, ts):
    assert (
        decode(create_messages_df(spark, [payload("A", ts)])).first().reason
        == "impossible_timestamp"
    )


def test_inventory_infers_paths_and_types_from_raw_json(spark):
    payloads = [
        b'{"a": 1, "a": {"b": {"c": {"d": 2.0}}}, "A": 1e3, "list": [{"hidden": 1}]}',
        b'{"a.b": {}, "a": {"b": {}}, "": -100000000000000000000000}',
        b'{"a": NaN}',
        b'{"a": 1} x',
    ]
    inventory = collect_sorted_tuples(
        field_inventory(create_messages_df(spark, payloads))
    )
    assert Counter({row[:2]: row[2] for row in inventory}) == {
        ("", "integer"): 1,
        ("A", "decimal"): 1,
        ("a", "object"): 2,
        ("a.b", "object"): 2,
        ("a.b.c", "object"): 1,
        ("a.b.c.d", "decimal"): 1,
        ("list", "array"): 1,
    }


def reference_field_types(value, prefix=""):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "integer",
    }
    for key, child in value.items() if isinstance(value, dict) else ():
        yield prefix + key, (
            "null" if child is None else type_names.get(type(child), "decimal")
        )
        yield from reference_field_types(child, f"{prefix}{key}.")


def test_inventory_of_generated_objects(spark):
    rng = random.Random(1)
    strings = ["", "a", '"', "\\", ":", '":', "{", "]", "1, 2", "é\u2028", "t"]
    leaves = [*strings, 0, -12, 1.5, 1e-20, True, False, None]

    def generate_value(depth):
        members = [
            generate_value(depth - 1) for _ in range(rng.randrange(4) * (depth > 0))
        ]
        as_object = {rng.choice(strings): member for member in members}
        return rng.choice([as_object, as_object, members, *rng.sample(leaves, 2)])

    documents = [generate_value(3) for _ in range(2000)]
    dump_options = [
        {},
        {"indent": 1, "separators": (" ,", " : "), "ensure_ascii": False},
    ]
    payloads = [
        json.dumps(document, **rng.choice(dump_options)).encode()
        for document in documents
    ]
    inventory = collect_sorted_tuples(
        field_inventory(create_messages_df(spark, payloads))
    )
    expected = Counter(
        field
        for document in documents
        for field in set(reference_field_types(document))
    )
    assert {row[:2]: row[2] for row in inventory} == expected


def test_inventory_handles_deep_nesting_and_long_strings(spark):
    nested_payload = b'{"a":' * 3000 + json.dumps("\n" * 200_000).encode() + b"}" * 3000
    inventory = collect_sorted_tuples(
        field_inventory(create_messages_df(spark, [nested_payload])),
        "field_path",
        "json_type",
    )
    assert len(inventory) == 3000 and inventory[-1] == (".".join("a" * 3000), "string")


def test_repeated_old_measurement_is_reported_as_stale(spark):
    def build_payload(poll_offset_seconds, measured_ts):
        entry = {"air_quality": {"dt": measured_ts}}
        return json.dumps(
            {"city": "A", "timestamp": START_TS + poll_offset_seconds, **entry}
        ).encode()

    valid_ts_payloads = [
        build_payload(0, START_TS),
        build_payload(3600, START_TS),
        build_payload(3601, START_TS),
        build_payload(4000, START_TS + 3997),
    ]
    invalid_ts_payloads = [
        build_payload(0, None),
        build_payload(0, "now"),
        build_payload(0, -(2**63)),
    ]
    staleness_df = summarise_staleness(
        decode(create_messages_df(spark, valid_ts_payloads + invalid_ts_payloads))
    )
    assert collect_sorted_tuples(staleness_df.drop("reading_date")) == [
        ("A", 4, 2, 1, 1801.0, 3601)
    ]
