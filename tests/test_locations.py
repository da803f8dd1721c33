"""The illness map and predicted positions, on made-up statuses."""

import datetime as dt
import json
import random

import pytest

from kwaal.operators.scoring import load_topic_snapshot
from kwaal.plans import locations

DAY = dt.date(2017, 1, 2)


def _status(i, text, landed=0, lon=None, lat=None, box=None, created="Mon Jan 02 10:00:00 +0000 2017"):
    place = {"bounding_box": {"coordinates": [[[box[0], box[1]], [box[2], box[1]], [box[2], box[3]], [box[0], box[3]]]]}} if box else None
    point = {"type": "Point", "coordinates": [lon, lat]} if lon else None
    payload = {"id": i, "created_at": created, "text": text, "lang": "nl", "user": {"name": "ik"}, "coordinates": point, "place": place}
    return ("f.json", dt.datetime(2017, 1, 2, 12, landed), json.dumps(payload))


@pytest.fixture(scope="module")
def models(spark):
    vectors = spark.createDataFrame([("ziek", [1.0, 0.0]), ("fiets", [0.0, 1.0])], "word string, vector array<float>")
    rows = [("griep", "r1", True, None, None, ["ziek"]), ("stuk", "r2", True, None, None, ["onbekend"])]
    reports = spark.createDataFrame(rows, "name string, _id string, enabled boolean, type string, mode string, parameters array<string>")
    return load_topic_snapshot(reports, vectors), vectors


def _feed(spark, rows):
    return spark.createDataFrame(rows, "feed_file string, landed_at timestamp, payload string")


def test_map_counts_a_status_once_where_it_lies(spark, models):
    feed = _feed(
        spark,
        [
            _status(1, "ziek ziek", 1, 5.2, 52.1),
            _status(1, "ziek", 5, 6.2, 52.1),  # landed again, elsewhere
            _status(2, "fiets", 2, 5.49, 52.49),
            _status(3, "ziek", 3, box=(4.0, 51.0, 5.0, 52.2)),
            _status(4, "ziek", 3, 5.2, 52.1, created="junk"),
            _status(5, "ziek", 3, 8.0, 52.1),  # outside the box
            ("f.json", dt.datetime(2017, 1, 2), "{broken"),
        ],
    )
    posts = locations.located_posts(feed, "key")
    got = sorted(map(tuple, locations.topic_map(posts, *models, "griep").collect()))
    assert got == [(DAY, 4.5, 51.5, 1, 1, 1.0), (DAY, 5.0, 52.0, 2, 1, 0.5)]
    assert {r["hits"] for r in locations.topic_map(posts, *models, "stuk").collect()} == {0}


def test_town_words_place_a_post(spark, tmp_path):
    rng = random.Random(4)
    towns = {"noord": (6.5, 53.2), "zuid": (5.7, 51.0)}
    rows = []
    for i in range(2000):
        town, (lon, lat) = rng.choice(list(towns.items()))
        words = [rng.choice(["de", "het", "een", f"w{rng.randrange(500)}"]) for _ in range(5)] + [town]
        rows.append((str(i), words, lon + rng.gauss(0, 0.05), lat + rng.gauss(0, 0.05)))
    schema = "url string, message_words array<string>, lon double, lat double"
    locations.train_locations(spark.createDataFrame(rows, schema), str(tmp_path / "model"))
    new = [("a", ["de", "noord"], None, None), ("b", ["zuid", "w1"], None, None), ("c", ["nieuw"], None, None), ("d", [], None, None)]
    new += [("e", None, None, None), ("f", ["de", "noord"], 9.0, 9.0)]
    got = {r["url"]: (r["lon"], r["lat"]) for r in locations.predict_locations(spark.createDataFrame(new, schema), str(tmp_path / "model")).collect()}
    assert abs(got["a"][0] - 6.5) < 0.1 and abs(got["a"][1] - 53.2) < 0.1 and abs(got["b"][1] - 51.0) < 0.1
    assert got["c"] == got["d"] == got["e"] and got["a"] == got["f"]
    means = [sum(r[k] for r in rows) / len(rows) for k in (2, 3)]
    assert got["c"] == pytest.approx(means)


def test_no_training_points(spark, tmp_path):
    posts = spark.createDataFrame([("a", ["x"], None, None)], "url string, message_words array<string>, lon double, lat double")
    locations.train_locations(posts, str(tmp_path / "model"))
    assert [tuple(r) for r in locations.predict_locations(posts, str(tmp_path / "model"), (5.0, 52.0)).collect()] == [("a", 5.0, 52.0)]
