"""A synthetic, noise-free portfolio whose expected results can be calculated by hand.

Unless its scenario overrides the defaults, a site uses 100 kWh of electricity and 50 kWh of gas per
hour at 8 degrees, with emission factors of 0.20 and 0.18. This gives 254.736 tCO2e in the leap year
2024 and 254.040 tCO2e over 365 days. Every facility target is a 45% reduction from 2024 to 2030, so
a 15% reduction is required in 2026.
"""

from tests.tables import at, facility, factor_row, hours, reading, weather_row

AS_OF = at("2026-06-01")
BASELINE_TCO2E = 254.736

FACILITY_NAMES = {
    "FLAT": "Head Office",
    "SPIKE": "North Depot",
    "DRIFT": "Server Hall",
    "GOOD": "Retrofit House",
    "COLD": "South Depot",
    "STALE": "Old Annex",
    "EMPTY": "New Annex",
}


def tables():
    history = hours("2024-01-01", "2026-06-01")
    return {
        "energy_readings": [
            reading(ts, site, *usage)
            for site in FACILITY_NAMES
            for ts in history
            if (usage := _simulate_energy_use(site, ts))
        ],
        "weather": [
            weather_row(
                ts, city, 3.0 if city == "Frostby" and _is_cold_snap(ts) else 8.0
            )
            for city in ("Town", "Frostby")
            for ts in history
        ],
        "facilities": [
            facility(site, name, city="Frostby" if site == "COLD" else "Town")
            for site, name in FACILITY_NAMES.items()
        ],
        "emission_factors": [
            factor_row("R", "electricity", 0.20),
            factor_row("R", "gas", 0.18),
        ],
        "targets": [
            *(
                ("facility", site, 2024, BASELINE_TCO2E, 2030, 45.0)
                for site in FACILITY_NAMES
            ),
            ("org", None, 2024, 6 * BASELINE_TCO2E, 2030, 50.0),
        ],
    }


def _is_cold_snap(ts):
    return (ts.year, ts.month) == (2025, 1)


def _simulate_energy_use(site, ts):
    if site == "EMPTY" or (site == "STALE" and ts >= at("2026-02-15")):
        return None
    if site == "SPIKE" and at("2025-03-05") <= ts < at("2025-04-21"):
        return 180.0, 50.0
    if site == "DRIFT":
        return 100.0 + 3 * (ts.year - 2024), 50.0
    if site == "GOOD" and ts.year > 2024:
        return 70.0, 50.0
    if site == "COLD" and _is_cold_snap(ts):
        return 100.0, 75.0
    return 100.0, 50.0
