import json

import pytest
from dockwise.sources import processed
from dockwise.sources.processed import  scan_processed
from dockwise.sources.raw_zone import scan_raw

# A made-up run of three small documents, stored as in the raw zone.
GOLDEN = {
    "status": {"metadata": {"collected_at": "2024-08-01T12:00:00+00:00", "record_count": 3},
               "data": {"data": {"stations": [
                   {"station_id": 1, "numBikesAvailable": 5, "numDocksAvailable": 15, "is_installed": 1,
                    "is_renting": 1, "is_returning": 1},
                   {"station_id": 2, "numBikesAvailable": 0, "numDocksAvailable": 30, "is_installed": 1,
                    "is_renting": 0, "is_returning": 1},
                   {"station_id": 3, "numBikesAvailable": 7, "numDocksAvailable": 3, "is_installed": 1,
                    "is_renting": 1, "is_returning": 1}]}}},
    "info": {"metadata": {"collected_at": "2024-08-01T12:00:00+00:00", "record_count": 3},
             "data": {"data": {"stations": [
                 {"station_id": 1, "capacity": 20, "lat": 48.85, "lon": 2.35, "name": "Place Nord"},
                 {"station_id": 2, "capacity": 30, "lat": 48.86, "lon": 2.36, "name": "Quai Sud"},
                 {"station_id": 9, "capacity": 12, "lat": 48.87, "lon": 2.37, "name": "Rue Est"}]}}},
    "weather": {"hourly": {"time": ["2024-08-01T12:00", "2024-08-01T13:00", "2024-08-01T14:00"],
                           "temperature_2m": [21.5, 22.0, 23.5], "weather_code": [3, 4, 61]}},
}


def _store_golden(root):
    paths = {}
    for feed, doc in GOLDEN.items():
        folder = f"{root}/raw/{feed}/year=2024/month=08/day=01/hour=12"
        import os
        os.makedirs(folder, exist_ok=True)
        paths[feed] = f"{folder}/snapshot_20240801T120000Z.json"
        with open(paths[feed], "w") as fh:
            fh.write(json.dumps(doc) + "\n")
    return paths


def test_golden_run_in_local_time(spark, scratch):
    from dockwise.operators.enrich import enrich_snapshots

    paths = _store_golden(scratch)
    status, info, weather = (scan_raw(spark, paths[f], f) for f in ("status", "info", "weather"))
    rows = enrich_snapshots(status, info, weather, weather_tz="Europe/Paris").collect()
    assert {(r.weather_time, r.temperature, r.weather_code, r.weather_description) for r in rows} == {
        ("2024-08-01T14:00", 23.5, 61, "Pluie faible")}
