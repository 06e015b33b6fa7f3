"""A small test portfolio covering every kind of edge-case row that the tables allow.

All data is synthetic, including the user questions and the deliberately corrupted responses in
the tool call log.
"""

import datetime as dt
import json
import math
import random

from tests.tables import HOUR, at, facility, factor_row, hours, on, reading, weather_row

FACILITIES = [
    facility("CAMPUS", "The Main Campus HQ"),
    facility("FAULTY", "North Depot", "warehouse"),
    facility("RISING", "Server Hall 2", "datacenter", "Hotspot", "ZERO", 200),
    facility("CHILLY", "South Depot", "warehouse", "Frostby", area=9000),
    facility("SUMMER", "Sun Court", city="Hotspot", area=1200),
    facility("STOPPED", "Old Annex", "Office", area=800),
    facility("RECENT", "New Annex", None, "TOWN ", area=0),
    facility("PATCHY", "Écluse d'Été", None, "Patchton", area=1500),
    facility("ANCIENT", "東京 倉庫", "warehouse", None, area=None),
    facility("BLANK", None, area=-5),
    facility("NO-GAS", "Server Hall 22", "datacenter", region="DRY"),
    facility("NO-POWER", "Annex", region="UNWIRED"),
    facility("nowhere", "Annex\nB", region=None),
    facility("SOLAR", 'Roof ("array")', "warehouse"),
    facility("Ａ", "Unmetered"),
    facility("\U0001f3ed", "Unmetered too"),
]
SITE_IDS = [row[0] for row in FACILITIES]
REQUESTED_SITE_IDS = [*SITE_IDS, "UNLISTED", "campus", "", None]
TOOLS = ["compute_emissions", "query_energy", "query_weather", "target_progress"]


def tables():
    rng = random.Random(7)
    return {
        "facilities": FACILITIES,
        "emission_factors": [
            factor_row("R", "electricity", 0.4137),
            factor_row("R", "gas", 0.1829, "2030-01-01"),
            factor_row("R", "steam", 9.0),
            factor_row("ZERO", "electricity", 0.0),
            factor_row("ZERO", "gas", 0.2011),
            factor_row("DRY", "electricity", 0.3),
            factor_row("DRY", "Gas", 0.2),
            factor_row("UNWIRED", "gas", 0.2),
        ],
        "factor_history": [
            *[factor_row("R", "electricity", 0.5, "1900-01-01", "2024-06-30")] * 2,
            factor_row("R", "electricity", 0.45, "2024-07-10", "9999-12-31"),
            factor_row("R", "electricity", 0.41, "2025-02-01", "2025-04-30"),
            factor_row("R", "electricity", 0.42, "2025-02-01", "2025-03-15"),
            factor_row("R", "electricity", 7.0, "2025-09-01", "2025-08-01"),
            factor_row("R", "gas", 0.18, "2024-03-01"),
            factor_row("R", "steam", 9.0, "2025-01-01"),
            factor_row("DRY", "electricity", 0.3),
            factor_row("DRY", "gas", 0.2, "2026-01-01"),
            factor_row("ZERO", "gas", 0.2, "2027-01-01"),
        ],
        "targets": [
            ("facility", "CAMPUS", 2024, 420.0, 2030, 45.0),
            ("facility", "FAULTY", 2024, 20.0, 2030, 50.0),
            ("facility", "RISING", 2025, 5.0, 2030, 41.0),
            ("facility", "CHILLY", 2024, 90.0, 2025, 10.0),
            ("facility", "SUMMER", 2024, -8.0, 2030, 44.0),
            ("facility", "STOPPED", 2024, 0.0, 2030, 45.0),
            ("facility", "RECENT", 2024, 50.0, 2030, 45.0),
            ("facility", "PATCHY", 2024, 30.0, 2024, 45.0),
            ("facility", "ANCIENT", None, None, None, None),
            ("facility", "BLANK", 2024, 1.5, 2030, 45.0),
            ("facility", "NO-GAS", 2024, 1.501, 2030, 45.0),
            ("facility", "UNLISTED", 2024, 10.0, 2030, 45.0),
            ("facility", "Ａ", 2024, 10.0, 2030, 45.0),
            ("facility", None, 2024, 10.0, 2030, 45.0),
            ("Facility", "SOLAR", 2024, 10.0, 2030, 45.0),
            ("org", "CAMPUS", 2024, 1.0, 2030, 1.0),
            ("org", None, 2024, 900.0, 2030, 50.0),
        ],
        "energy_readings": _generate_readings(rng),
        "weather": _generate_weather(rng),
        "reading_feed": _generate_feed(rng, 1500, _generate_feed_reading),
        "weather_feed": _generate_feed(rng, 400, _generate_feed_temperature),
        "window_requests": _generate_requests(rng),
        "questions": _generate_questions(rng),
        "tool_calls": _generate_tool_calls(rng),
        "report_signoffs": _generate_signoffs(rng),
    }


def _simulate_temperature(city, ts):
    seasonal_offset = -11 * math.cos(2 * math.pi * ts.timetuple().tm_yday / 365)
    if city == "Frostby" and ts.year == 2025:
        seasonal_offset += {1: -9, 4: -9, 11: -2}.get(ts.month, 0)
    if city == "Hotspot" and (ts.year, ts.month) == (2025, 4):
        seasonal_offset += 16
    return 13 + seasonal_offset + 3 * math.sin(ts.hour / 4)


def surge(site, ts):
    month = ts.year, ts.month
    if site == "RISING":
        return 1.12 ** ((ts - at("2024-01-01")).days / 365)
    is_surging_by_site = {
        "FAULTY": at("2025-03-05") <= ts < at("2025-04-21") or ts >= at("2025-08-01"),
        "CHILLY": month in [(2025, 1), (2025, 4), (2025, 11)],
        "SUMMER": month == (2025, 4),
        "PATCHY": month in [(2025, 2), (2025, 6)],
        "UNLISTED": month == (2025, 5),
    }
    return 1.5 if is_surging_by_site.get(site) else 1.0


def _generate_readings(rng):
    def generate_clean_rows(site, timestamps, meter="M1"):
        for ts in timestamps:
            scale = surge(site, ts) * rng.uniform(0.95, 1.05)
            electricity = (30 if 8 <= ts.hour < 18 else 20) * scale
            gas = (4 + max(0, 15 - _simulate_temperature("Town", ts))) * scale
            yield reading(ts, site, round(electricity, 1), round(gas, 1), meter=meter)

    history = hours("2024-01-01", "2026-03-28", 5)
    missing_months = [(2024, 9), (2025, 7)]
    clean_rows = [
        *generate_clean_rows("CAMPUS", hours("2024-01-01", "2026-03-28")),
        *generate_clean_rows("CAMPUS", hours("2023-11-20", "2026-03-30", 7), "m1"),
        *generate_clean_rows("CAMPUS", hours("2024-01-01", "2025-01-01", 8), ""),
        *generate_clean_rows(
            "STOPPED", [*hours("2024-01-01", "2026-01-01", 9), at("2025-12-31 23:00")]
        ),
        *generate_clean_rows(
            "RECENT", hours("2025-03-27 01:00", "2026-03-26 01:00", 5)
        ),
        *generate_clean_rows(
            "PATCHY",
            [ts for ts in history if (ts.year, ts.month) not in missing_months],
        ),
        *generate_clean_rows(
            "ANCIENT",
            [*hours("1969-12-31 19:00", "1970-01-01 06:00", 3), at("2024-02-29")],
        ),
    ]
    for site in ("FAULTY", "RISING", "CHILLY", "SUMMER", "UNLISTED"):
        clean_rows += generate_clean_rows(site, history)
    for site in ("NO-GAS", "NO-POWER", "nowhere"):
        clean_rows += generate_clean_rows(site, history[::19])

    rows = [row for clean_row in clean_rows for row in _inject_faults(rng, clean_row)]
    rows += [reading(ts, "BLANK", None, None, None) for ts in history[::50]]
    rows += [reading(ts, "SOLAR", -float(ts.hour), 0.0) for ts in history[::7]]
    rows += [reading("2024-06-03 02:00", "UNLISTED", 3e7, 1.0, meter="M1")]
    for start, length, kwh in [
        ("2024-05-01 18:00", 12, 0.0),
        ("2024-05-02 06:00", 11, 7.5),
    ]:
        rows += [
            reading(at(start) + n * HOUR, "CAMPUS", kwh, meter="M9")
            for n in range(length)
        ]
    rows += [
        reading(ts, "CAMPUS", 7.5, meter="M9")
        for ts in hours("2024-12-30", "2025-01-02")
    ]
    rows += [
        reading(ts, "CAMPUS", 7.5, meter="M9")
        for ts in hours("2025-01-03", "2025-01-04")
    ]
    rows += [
        reading("2024-12-31 05:00", "CAMPUS", kwh, meter="M9") for kwh in (2.0, None)
    ]
    rng.shuffle(rows)
    return rows


def _inject_faults(rng, row):
    """Drop, duplicate or corrupt the row with 3% probability; otherwise return `[row]`."""
    if rng.random() > 0.03:
        return [row]
    ts, site, electricity, gas, _, meter = row
    corrupted_row = reading(
        ts,
        site,
        rng.choice([electricity, None, -electricity, 4 * electricity]),
        rng.choice([gas, gas, None, -gas]),
        rng.choice([" Estimate ", "estimate", "\testimate", None]),
        meter,
    )
    return rng.choice([[], [row, row], [corrupted_row], [row, corrupted_row]])


def _generate_weather(rng):
    rows = []
    for city, step in [
        ("Town", 1),
        ("Frostby", 5),
        ("Hotspot", 5),
        ("Patchton", 5),
        ("Void", 97),
    ]:
        for ts in hours("2023-12-27", "2026-03-28 02:00", step):
            month = ts.year, ts.month
            temp = round(_simulate_temperature(city, ts) + rng.gauss(0, 1), 1)
            if city == "Patchton" and month in [(2024, 2), (2025, 6)]:
                temps = [None] if month == (2025, 6) else []
            elif rng.random() < 0.02:
                temps = rng.choice(
                    [[], [None], [temp, temp], [temp, temp, temp + 3, None]]
                )
            else:
                temps = [temp]
            rows += [weather_row(ts, city, value) for value in temps]
    return rows


def _generate_feed(rng, num_deliveries, generate_payload):
    rows = []
    for delivery_id in rng.sample(
        range(10**12, 10**12 + 10 * num_deliveries), num_deliveries
    ):
        event_hour = at("2026-03-27") + HOUR * rng.choice(
            [*range(20, 32), *range(112, 124), 200, 201]
        )
        delay_minutes = rng.choice(
            [0, 7, 67, 67, 67, 120, 121, 48 * 60, 48 * 60 + 67, 4000, -1]
        )
        received_at = event_hour + dt.timedelta(minutes=delay_minutes)
        unaligned_ts = event_hour + dt.timedelta(microseconds=1)
        edge_case_timestamps = [
            None,
            unaligned_ts,
            event_hour - 9000 * HOUR,
            at("2023-05-01"),
        ]
        ts = rng.choice(edge_case_timestamps) if rng.random() < 0.2 else event_hour
        rows += [(delivery_id, received_at, *generate_payload(rng, ts))] * rng.choice(
            [1, 1, 1, 1, 3]
        )
    rng.shuffle(rows)
    return rows


def _generate_feed_reading(rng, ts):
    def generate_kwh():
        return rng.choice(
            [None, -2.0, *(round(rng.uniform(10, 70), 1) for _ in range(6))]
        )

    site = rng.choice([*SITE_IDS[:7], "CAMPUS", "Ａ", "UNLISTED", "campus", None])
    source = rng.choice(["meter", "meter", " METER ", "estimate", "guess", None])
    return reading(
        ts,
        site,
        generate_kwh(),
        generate_kwh(),
        source,
        rng.choice(["M1"] * 6 + ["m1", None]),
    )


def _generate_feed_temperature(rng, ts):
    city = rng.choice(["Town", "Town", "Frostby", "Hotspot", "town", None])
    return ts, city, rng.choice([None, 18.0, 22.0, round(rng.uniform(-5, 35), 2)])


def _generate_requests(rng):
    boundary_dates = (
        "0001-01-01 1969-12-31 2023-12-31 2024-01-01 2024-02-29 2024-09-01 2024-09-30 2025-01-01 "
        "2025-03-26 2025-03-27 2025-03-28 2025-12-31 2026-01-01 2026-03-27 2026-03-28 2026-03-29 "
        "2199-12-31"
    )
    dates = [*map(on, boundary_dates.split()), None]
    rows = []
    for request_id in range(1200):
        start, end = rng.choices(dates, k=2)
        if start and end and rng.random() < 0.8:
            start, end = sorted([start, end])
        tool = rng.choice([*TOOLS, *TOOLS[:2], "Query_Energy", "list_facilities", None])
        rows.append((request_id, tool, rng.choice(REQUESTED_SITE_IDS), start, end))
    return rows


def _generate_questions(rng):
    site_texts = [
        None,
        "",
        " the ",
        "?!",
        "HQ",
        "depot",
        "the NORTH depot.",
        "depot\tnorth north",
    ]
    site_texts += [
        "server hall 2",
        "écluse ÉTÉ",
        "ecluse",
        "東京",
        "annex b",
        "no gas",
        "town office",
    ]
    site_texts += ["faulty", "old annex", "unmetered too", "Frostby " * 300, "atlantis"]
    period_texts = [
        None,
        None,
        "",
        " \t",
        "2025",
        "0999",
        "9999",
        "March  2025",
        "\nq1 2026 ",
    ]
    period_texts += [
        "LAST month",
        "this month",
        "last year",
        "this year",
        "mar 2025",
        "２０２５",
        "2025.",
    ]
    period_texts += ["february 2024", "may 2025", "september\x0b2024", "Q5 2025"]
    period_texts += [
        "Spring 2025",
        "and winter 2024?",
        "fall 2025",
        "winter 9999",
        "autumn 9999",
        "?",
    ]
    period_texts += [
        "and April?",
        "june",
        "and and may",
        "may ?",
        "this month so far",
        "and 2024",
    ]
    timestamps = [at("2025-12-31 23:59:59"), at("2026-01-01"), at("2026-03-31 12:00")]
    intents = [
        "emissions",
        "emissions",
        "report",
        "Report",
        "energy",
        "target",
        "diagnose",
        None,
    ]
    return [
        (question_id, rng.choice([0, rng.randrange(80)]), *map(rng.choice, choices))
        for question_id in rng.sample(range(10**5), 1000)
        for choices in [(timestamps, intents, site_texts, period_texts)]
    ]


def _generate_signoffs(rng):
    periods = [
        ("2025-01-01", "2025-03-31"),
        ("2025-01-01", "2025-12-31"),
        ("2025-03-31",) * 2,
    ]
    periods += [("2024-01-01", "2024-02-29"), ("2024-02-10", "2024-04-02")]
    periods += [("2025-06-20", "2025-06-10"), ("2026-03-20", "9999-12-31")]
    periods += [("1800-01-01", "2024-01-15"), ("2031-01-01", "2031-03-31")]
    timestamps = [at("2025-01-01"), at("2026-01-01"), at("2026-04-01 10:00:01")]
    decisions = [*["approved"] * 6, "Approved", "changes_requested", None]
    rows = [
        (
            signoff_id,
            rng.choice(timestamps),
            site,
            *map(on, rng.choice(periods)),
            rng.choice(decisions),
            None,
        )
        for signoff_id in rng.sample(range(10**5), 200)
        for site in [rng.choice(REQUESTED_SITE_IDS[:-1])]
    ]
    return rows + rows[:30]


def _generate_tool_calls(rng):
    monthly_record = {"month": "2025-03-01", "electricity_kwh": 1234.5, "gas_kwh": 0}
    results = [
        [monthly_record, {"gas_kwh": 1e21, "month": "2025-02-30"}, {}],
        [{"Month": "2025-01-01", "electricity_kwh": "12", "gas_kwh": True}],
        [
            {"month": "2025-1-1", "electricity_kwh": -0.1, "gas_kwh": [1]},
            {"month": 202501},
        ],
        [monthly_record, 3],
        monthly_record,
        [],
        {},
        *(
            {"total_tco2e": t, "electricity_kwh": 0.0}
            for t in (0, 0.0, 0.123, 0.001, 10)
        ),
        {"TOTAL_TCO2E": 0, "electricity_kwh": 0},
    ]
    payloads = [
        *map(json.dumps, results),
        None,
        [monthly_record],
        json.dumps([monthly_record])[:-1],
    ]
    envelopes = [
        json.dumps({"columns": ["output"], "rows": [[payload]]}) for payload in payloads
    ]
    responses = [
        *envelopes,
        *(json.dumps([{"type": "text", "text": e}]) for e in envelopes),
    ]
    responses += [
        None,
        "",
        "error: timed out",
        envelopes[0][:-3],
        envelopes[0] + " and more",
    ]
    responses += [f"[{envelopes[0]}]", f"\n{envelopes[0]}\t"]
    responses += ["total_tco2e: 0 ,electricity_kwh:0.00"]
    dates = [
        None,
        "",
        "2026-01-01",
        "2026-01-02",
        "2026-02-30",
        "2027-1-1",
        "2027-01-01\n",
        "soon",
    ]
    rows = []
    for call_id in range(900):
        tool_input = (
            rng.choice(REQUESTED_SITE_IDS[-6:]),
            rng.choice(dates),
            rng.choice(dates),
        )
        row = (
            call_id,
            rng.choice(
                [at("2025-12-31 23:59:59"), at("2026-01-01"), at("2026-01-02 01:00")]
            ),
            rng.choice(["ana", "Ana", None]),
            rng.choice([*TOOLS, "query_energy", "QUERY_ENERGY"]),
            rng.choice([tool_input, tool_input, (None, None, None), None]),
            rng.choice(responses),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows
