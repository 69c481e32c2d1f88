"""Closest names and nearest places against comparisons with every location.  Names and places are made up."""

import math
import random

from envelope_rows import envelope, envelopes_df, place, places_df

from veldcast.operators import dimension, matching

PROVINCES = ["Umzanto", "Sefateng"]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_a_comparison_with_every_name(spark):
    chance = random.Random(1)
    names = ["".join(chance.choice("abê ") for _ in range(chance.randrange(1, 11))) for _ in range(150)] + ["A", "ab", "AB "]
    places = [place(i, name, chance.choice(PROVINCES)) for i, name in enumerate(names)]
    landed = [name[: chance.randrange(1, 12)] + chance.choice(["", "x", " KZ", "ê"]) for name in names] + ["", "Quite another name", "zz"]
    rows = [envelope(i, name, chance.choice([*PROVINCES, "UMZANTO ", "Nowhere"]), data=False) for i, name in enumerate(landed)]
    rows += [envelope(900, None, PROVINCES[0], data=False), envelope(901, "ab", None, data=False)]
    dim = dimension.seed_dimension(places_df(spark, places))
    found = {(r["municipality"], r["province"]): (r["distance"], r["suggestions"]) for r in matching.location_suggestions(envelopes_df(spark, rows), dim).collect()}

    known = {(p["name"], p["province"]) for p in places}
    unknown = {(r["municipality"], r["province"]) for r in rows if None not in (r["municipality"], r["province"])} - known
    assert set(found) == unknown and len(unknown) > 100
    for name, province in unknown:
        near = {}
        for other, other_province in known:
            if other_province.lower() == province.strip(" ").lower():
                near.setdefault(edits(name.strip(" ").lower(), other.strip(" ").lower()), set()).add(other)
        best = min(near, default=99)
        assert found[name, province] == ((best, sorted(near[best], key=str.encode)) if best <= 3 else (None, []))


def test_nearest_equals_a_comparison_with_every_place(spark):
    chance = random.Random(2)

    def point(far):
        return (chance.uniform(-90, 90), chance.uniform(-180, 180)) if far else (chance.uniform(-34, -23), chance.uniform(17, 32))

    where = [point(i % 10 == 0) for i in range(300)]
    places = [place(i, f"P{i}", lat=lat, lon=lon) for i, (lat, lon) in enumerate([*where, where[5]])]
    asked = [point(i % 3 == 0) for i in range(200)] + [(round(a, 6), round(b, 6)) for a, b in where[:20]]
    rows = [envelope(i, "Unknown", lat=lat, lon=lon) for i, (lat, lon) in enumerate(asked)]
    rows += [envelope(800, None, lat=None), envelope(801, "P1", data=False), envelope(802, "Unknown", lat=None, data=False)]
    dim = dimension.seed_dimension(places_df(spark, places))
    found = {r["request_id"]: r for r in matching.nearest_location(envelopes_df(spark, rows), dim).collect()}
    assert set(found) == set(range(len(asked)))

    def km(a, b):
        (p, q), (s, t) = [[math.radians(v) for v in point] for point in (a, b)]
        return 12742 * math.asin(math.sqrt(math.sin((s - p) / 2) ** 2 + math.cos(p) * math.cos(s) * math.sin((t - q) / 2) ** 2))

    known = [(r["municipality_id"], (float(r["lat"]), float(r["lon"]))) for r in dim.collect()]
    for i, at in enumerate(asked):
        distance, nearest = min((round(km(at, there), 6), n) for n, there in known)
        assert (found[i]["municipality_id"], round(found[i]["distance_km"], 6)) == (nearest, distance)
    assert all(found[len(asked) - 20 + i]["distance_km"] == 0 for i in range(20))


def test_without_locations(spark):
    dim = dimension.seed_dimension(places_df(spark, []))
    landed = envelopes_df(spark, [envelope(1)])
    assert matching.nearest_location(landed, dim).count() == 0
    assert [(r["distance"], r["suggestions"]) for r in matching.location_suggestions(landed, dim).collect()] == [(None, [])]
