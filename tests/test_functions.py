"""Tests for column expressions. The invalid values are synthetic."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hashmark.functions import games, names, numbers, odds, players, text, times
from tests.builders import make_df


def check(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert (
        dict(zip(cases, df.select(column_fn("value")).toArrow()[0].to_pylist()))
        == cases
    )


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def test_trim_removes_only_leading_and_trailing_whitespace(spark):
    padded = f"{text.WHITESPACE_CHARS}a b{text.WHITESPACE_CHARS}"
    check(
        spark,
        text.trimmed,
        {padded: "a b", "\x1fa\x00": "\x1fa\x00", "à": "à", " ": "", None: None},
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        "1": 1.0,
        "+3.5": 3.5,
        "-.5": -0.5,
        "7.": 7.0,
        "1e2": 100.0,
        f"{text.WHITESPACE_CHARS}4{text.WHITESPACE_CHARS}": 4.0,
    }
    invalid_inputs = [
        "x",
        "PK",
        "44,5",
        "3d",
        "2f",
        "0x1p3",
        "inf",
        "NaN",
        "1e999",
        "-1e999",
        "−3",
        "٣",
        "1.2.3",
        ".",
        "",
        None,
    ]
    check(spark, numbers.parse_number, {**valid_cases, **dict.fromkeys(invalid_inputs)})


@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=30))
def test_parse_number_round_trips_finite_doubles(spark, doubles):
    check(spark, numbers.parse_number, {repr(value): value for value in doubles})


def test_nearest_int_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    cases = {
        -110.5: -111,
        110.5: 111,
        110.49: 110,
        2147483647.4: 2147483647,
        2147483647.5: None,
        -1e30: None,
    }
    check(spark, numbers.nearest_int, cases, "double")


def test_parse_instant_defaults_to_midnight_and_utc(spark):
    valid_cases = {
        "2024-09-08": utc(2024, 9, 8),
        " 2024-09-08 13:05\t": utc(2024, 9, 8, 13, 5),
        "2024-09-08T13:05Z": utc(2024, 9, 8, 13, 5),
        "2024-09-08T23:05-05:00": utc(2024, 9, 9, 4, 5),
        "2024-03-10 02:30:00": utc(2024, 3, 10, 2, 30),
        "2024-09-08T13:05:06.1234567+05:30": utc(2024, 9, 8, 7, 35, 6, 123456),
    }
    invalid_inputs = [
        "TBD",
        "",
        "2024",
        "2024-9-8",
        "2023-02-29",
        "2024-09-08 24:00",
        "2024-09-08T13",
        "2024-09-08Z",
        "now",
        None,
    ]
    check(spark, times.parse_instant, {**valid_cases, **dict.fromkeys(invalid_inputs)})


@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
            st.integers(-720, 840),
        ),
        min_size=30,
    )
)
def test_parse_instant_round_trips_iso_timestamps(spark, samples):
    aware_timestamps = [
        ts.replace(tzinfo=timezone(timedelta(minutes=offset))) for ts, offset in samples
    ]
    check(spark, times.parse_instant, {ts.isoformat(): ts for ts in aware_timestamps})


def test_time_slot_uses_wall_clock_time(spark):
    sunday_slots = {
        0: "Sunday Morning",
        11: "Sunday Morning",
        13: "Sunday Early Window",
        15: "Sunday Late Window",
    }
    sunday_slots |= {
        16: "Sunday Late Window",
        19: "Sunday Night",
        23: "Sunday Night",
        **dict.fromkeys((12, 14, 17, 18), "Unknown"),
    }
    cases = {f"2024-09-08 {hour:02d}:59": slot for hour, slot in sunday_slots.items()}
    cases |= {"2024-09-08": "Sunday Morning", "2024-09-08T23:00-05:00": "Sunday Night"}
    cases |= {"2024-09-05 20:20": "Thursday", "2024-09-09 00:00": "Monday"}
    cases |= dict.fromkeys(
        ("2024-09-04 12:00", "2024-09-07 16:00", "TBD", None), "Unknown"
    )
    check(spark, lambda column: games.time_slot(times.parse_wall_clock(column)), cases)


def test_game_id_puts_the_home_team_first(spark):
    df = make_df(
        spark, [(2024, 1, "KC", "LV")], "season int, week int, home string, away string"
    )
    assert df.select(games.game_id(*df.columns)).first()[0] == "2024_01_KC_LV"
    check(spark, games.seasonweek_of_game, {"2024_01_KC_LV": 202401, "final": None})


def test_missing_and_surrogate_id_checks_are_case_sensitive(spark):
    missing_ids = [None, "", " ", "None", " nan\t"]
    present_ids = ["NaN", "none", "0", " p1"]
    check(
        spark,
        players.is_missing_id,
        {**dict.fromkeys(missing_ids, True), **dict.fromkeys(present_ids, False)},
    )
    check(
        spark,
        players.is_surrogate,
        {"legacy_1": True, "legacyX1": False, "Legacy_1": False},
    )


def test_surrogate_id_is_stable(spark):
    df = make_df(
        spark,
        [("Nobody", 2024, 1, "KC", "LV")],
        "name string, season int, week int, team string, other string",
    )
    assert (
        df.select(players.surrogate_id(*df.columns)).first()[0]
        == "legacy_bc02d10317faa4a3"
    )


def test_normalises_sportsbook_names(spark):
    cases = {
        **dict.fromkeys(("draft kings", " DK\t", "King of the Draft"), "DraftKings"),
        **dict.fromkeys(("Fan duel", "fd", "Fanatic Duel"), "FanDuel"),
        **dict.fromkeys(("Fanatics Sportsbook", "betfanatics"), "Fanatics"),
        **{" Other ": "Other", "D K": "D K", "dks": "dks", None: ""},
    }
    check(spark, odds.canonical_book, cases)


def test_odds_arithmetic(spark):
    int32_min = -(2**31)
    check(
        spark,
        odds.implied_probability,
        {100: 0.5, -300: 0.75, 99: None, 0: None, int32_min: pytest.approx(1)},
        "int",
    )
    check(
        spark, odds.comparable_odds, {-100: 100, 100: 100, -101: -101, 0: None}, "int"
    )
    check(spark, odds.winnings, {150: 1.5, -200: 0.5}, "int")


def test_normalises_and_abbreviates_player_names(spark):
    cases = {
        " Zoë O'Brøn-Čar, Jr. (trial)": "zoe obron car",
        "Z.Car III": "z car",
        "...": None,
    }
    check(spark, names.plain_name, cases)
    check(spark, names.with_initial, {"zoe obron car": "z obron car", "zoe": "zoe"})
