"""Column functions against plain-Python versions on generated inputs.

Each generated example is a list of texts evaluated in one Spark job.
"""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plantpulse.functions.events import decode_event_value
from plantpulse.functions.times import numeric_key, parse_wire_timestamp

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

WIRE = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\.(\d{3})(Z|([+-])(\d{2}):(\d{2}))")


def wire_instant(text):
    """Strict reading of yyyy-MM-dd'T'HH:mm:ss.SSSXXX in plain Python."""
    if text is None:
        return None
    m = WIRE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, ms = (int(g) for g in m.groups()[:7])
    try:
        local = dt.datetime(y, mo, d, h, mi, s, ms * 1000)
    except ValueError:
        return None
    if m.group(8) == "Z":
        offset = 0
    else:
        oh, om = int(m.group(10)), int(m.group(11))
        if om > 59 or oh * 60 + om > 18 * 60:
            return None
        offset = (oh * 60 + om) * (1 if m.group(9) == "+" else -1)
    return local - dt.timedelta(minutes=offset)


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


wire_like = st.builds(
    lambda y, mo, d, h, mi, s, frac, off, tail: f"{y:04d}-{mo}-{d}T{h}:{mi}:{s}{frac}{off}{tail}",
    st.integers(1, 9999), two(0, 13), two(0, 32), two(0, 25), two(0, 61), two(0, 61),
    st.sampled_from([".123", ".000", ".999", ".5", "", ".1234"]),
    st.one_of(st.just("Z"), st.just(""), st.builds(lambda sign, h, m: f"{sign}{h}:{m}",
                                                   st.sampled_from("+-"), two(0, 20), two(0, 61))),
    st.sampled_from(["", "", "", "junk", " ", "Z"]))


@SETTINGS
@given(st.lists(wire_like, min_size=100, max_size=300))
def test_wire_timestamps_match_strict_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["x"] for r in df.select(parse_wire_timestamp("t").alias("x")).collect()]
    assert got == [wire_instant(t) for t in texts]


def event_parts(value):
    if value is None:
        return (None, None, None)
    parts = value.split(", ")
    num = re.compile(r"-?[0-9]+")
    if len(parts) != 3 or not num.fullmatch(parts[0]) or not num.fullmatch(parts[1]):
        return (None, None, None)
    w, s = int(parts[0]), int(parts[1])
    if not (-2**63 <= w < 2**63 and -2**31 <= s < 2**31):
        return (None, None, None)
    return (w, s, parts[2])


event_like = st.one_of(
    st.builds(lambda w, s, m, sep: f"{w}{sep}{s}{sep}{m}", st.integers(-10**13, 10**13), st.integers(-70, 70),
              st.sampled_from(["on time", "late", "", "late, retried", "x,y"]),
              st.sampled_from([", ", ", ", ",", " , "])),
    st.text(alphabet=", -0123456789ant", max_size=20),
    st.none())


@SETTINGS
@given(st.lists(event_like, min_size=100, max_size=300))
def test_event_values_match_python_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r["d"]) for r in df.select(decode_event_value("v").alias("d")).collect()]
    assert got == [event_parts(v) for v in values]


def key_ms(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    v = int(text)
    return v if -2**63 <= v < 2**63 else None


key_like = st.one_of(st.integers(-2**64, 2**64).map(str), st.text(alphabet=" -+0123456789.eNa", max_size=22), st.none())


@SETTINGS
@given(st.lists(key_like, min_size=100, max_size=300))
def test_numeric_keys_match_python(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r["x"] for r in df.select(numeric_key("k").alias("x")).collect()]
    assert got == [key_ms(k) for k in keys]


FIELDS = ("event", "factory", "serial", "type", "status", "lastStartedAt", "temperature", "ipAddress")
TEXT_FIELDS = ("event", "factory", "serial", "type", "status", "ipAddress")


def _reject_constant(name):
    raise ValueError(name)


def health_reason(value):
    """First reject reason of a health-check value, in plain Python."""
    if value is None or re.fullmatch(r"[ \t\r\n]*", value):
        return "empty"
    try:
        doc = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return "not_object"
    if not isinstance(doc, dict):
        return "not_object"
    if any(doc.get(f) is None for f in FIELDS):
        return "missing"

    def number(x):
        return isinstance(x, (int, float)) and not isinstance(x, bool)

    if not number(doc["temperature"]) or not all(isinstance(doc[f], str) or number(doc[f]) for f in TEXT_FIELDS):
        return "bad_type"
    if not isinstance(doc["lastStartedAt"], str) or wire_instant(doc["lastStartedAt"]) is None:
        return "bad_time"
    return None


field_value = st.one_of(st.text(alphabet="AZaz09 -éü\"\\", max_size=8), st.integers(-10**6, 10**6),
                        st.floats(-1e6, 1e6, allow_nan=False), st.booleans(), st.none(),
                        st.just({"a": 1}), st.just([1, 2]))


@st.composite
def health_values(draw):
    # made-up health checks, mutated at the field and at the text level
    doc = {"event": "HEALTH_CHECK", "factory": "Northfield", "serial": "AB12-CD34", "type": "WIND",
           "status": "RUNNING", "lastStartedAt": draw(wire_like), "temperature": 42.5, "ipAddress": "10.0.0.1"}
    for f in draw(st.lists(st.sampled_from(FIELDS), max_size=2, unique=True)):
        if draw(st.booleans()):
            del doc[f]
        else:
            doc[f] = draw(field_value)
    if draw(st.booleans()):
        doc["extra"] = draw(field_value)
    sep = draw(st.sampled_from([(",", ":"), (", ", " : "), (",", ": ")]))
    text = json.dumps(doc, separators=sep, ensure_ascii=draw(st.booleans()))
    edit = draw(st.sampled_from(["none", "none", "none", "truncate", "junk", "array", "spaces", "null", "empty",
                                 "brace", "twice"]))
    if edit == "truncate":
        text = text[:draw(st.integers(0, max(0, len(text) - 1)))]
    elif edit == "junk":
        text += draw(st.sampled_from([" x", "}", "]", ",{}", "\n1"]))
    elif edit == "array":
        text = f"[{text}]"
    elif edit == "spaces":
        text = f" \n\t{text}\r\n "
    elif edit == "null":
        text = "null"
    elif edit == "empty":
        text = draw(st.sampled_from(["", "   ", "\t\n"]))
    elif edit == "brace":
        text = text + "}"
    elif edit == "twice":
        text = text + text
    return text


@SETTINGS
@given(st.lists(health_values(), min_size=100, max_size=250))
def test_health_reasons_match_python(spark, values):
    from plantpulse.operators.health import checked_records
    rows = [(0, i, dt.datetime(2024, 1, 1), None, v) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, key string, value string")
    got = {r["offset"]: r["reason"] for r in checked_records(records).collect()}
    for i, v in enumerate(values):
        assert got[i] == health_reason(v), v


def python_wire_text(ms, zone):
    from zoneinfo import ZoneInfo
    local = dt.datetime.fromtimestamp(ms // 1000, ZoneInfo(zone)).replace(microsecond=(ms % 1000) * 1000)
    offset = local.utcoffset()
    minutes = int(offset.total_seconds()) // 60
    suffix = "Z" if minutes == 0 else f"{'+' if minutes > 0 else '-'}{abs(minutes) // 60:02d}:{abs(minutes) % 60:02d}"
    return local.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ms % 1000:03d}" + suffix, local.date()


@SETTINGS
@given(st.lists(st.integers(63_072_000_000, 2_145_916_800_000), min_size=100, max_size=300),
       st.sampled_from(["UTC", "Europe/Madrid", "America/New_York", "Asia/Kolkata", "Australia/Adelaide"]))
def test_zone_text_and_dates_match_python(spark, millis, zone):
    from plantpulse.functions.times import format_wire_timestamp, local_date
    df = spark.createDataFrame([(m,) for m in millis], "ms long").select(F.timestamp_millis("ms").alias("t"))
    got = [(r["x"], r["d"]) for r in df.select(format_wire_timestamp("t", zone).alias("x"),
                                                 local_date("t", zone).alias("d")).collect()]
    assert got == [python_wire_text(m, zone) for m in millis]
