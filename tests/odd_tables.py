"""Small input tables covering nulls, duplicates, ties, boundary values and hot keys.

All data is synthetic, and the malformed lines are intentional.
"""

import random
from datetime import date, datetime, timedelta

from pyspark.sql.types import StructType

from stayrank.sources import tables
from tests.support import write_table

HOT_USER_ID = 2**40
HOT_LISTING_ID = 7
USER_IDS = [HOT_USER_ID, -3, *range(1, 40)]
LISTING_IDS = [-5, 2**62, *range(1, 239)]
UNKNOWN_LISTING_ID = 9999

NEIGHBOURHOODS = (
    ["Harbour"] * 12
    + ["Hill"] * 4
    + ["harbour", "Harbour ", "", "Caf\u00e9", "Cafe\u0301", None]
)
NEIGHBOURHOODS += ['Quay, "Old"', "null", "a|b", "\U0001f3e0", "\uff21"]
PRICES = [None, -20.0, 0.0, 50.99, 51.0, 100.99, 200.99, 300.99, 500.99, 501.0, 9173.0]
RATINGS = [None, -1.0, 1.99, 2.0, 4.0, 4.4, 4.9, 5.0, 5.3]

CSV_LINES = [
    None,
    "",
    " ",
    ",,,,,",
    "listing_id,host_is_superhost,neighbourhood_group_cleansed,accommodates,price,review_scores_rating",
    '300,1,"Quay, ""Old""",2,99.5,4.5',
    '"301","0","","3","1e2","-4.5E-1"',
    '302,1,"two\nlines",2,80,4',
    "303,1, padded ,2,80,4",
    "304,1,Hill,2,80",
    "305,1,Hill,2,80,4,extra",
    "306,t,Hill,two,$120.0,NaN",
    "307,1,Hill,2147483648,1e999,4.",
    "308,+1,Hill, 2,.5,4.0\n",
    '309,1,"unclosed,2,80,4',
    '310,1,mid"quote,2,80,4',
    '311,1,"closed"early,2,80,4',
    "99999999999999999999,1,Hill,2,80,4",
    "0000000000000000000000312,-0,Hill,40,50000,9",
    "313,,,,,",
    "314,1,Hill,\u0663,80d,0x1p2",
]

LIBSVM_TEXTS = [
    None,
    "",
    "   ",
    "13:0.0",
    "  1:1   2:-0.0  3:2.5E-1 13:0.0 ",
    "007:1e0 12:1e-999",
    "2:1.0 500:3.0 2147483647:1.0",
    "2:1.0 2147483648:1.0",
    "2147483648:1.0",
    "0:1.0 2:1.0",
    "3:1.0 2:1.0",
    "2:1.0 2:1.0",
    "None:1.0",
    "2:None",
    "2:NaN",
    "2:1e999",
    "2:1.0 3:",
    "2:.5",
    "2:1.0\t3:1.0",
    "2:1.0\n",
]

KNOWN_FEATURES = [
    ("listing", "place", name)
    for name in ("Hill", "Harbour", "", "null", 'Quay, "Old"')
]
KNOWN_FEATURES += [("user_rfm", "recency", name) for name in ("low", "medium", "high")]
KNOWN_FEATURES += [
    ("user_affinities", "place", name)
    for name in ("Hill", "Harbour", "Caf\u00e9", "gone")
]
OTHER_FEATURES = [
    ("listing", "place", name)
    for name in (None, " Hill", "a\\b\n", "\U0001f3e0", "\uff21")
]
OTHER_FEATURES += [
    ("user_affinities", None, None),
    ("intercept", "intercept", "intercept"),
]


def _maybe_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _random_listing_id(rng):
    return (
        HOT_LISTING_ID
        if rng.random() < 1 / 3
        else _maybe_edge_case(rng, rng.choice(LISTING_IDS), UNKNOWN_LISTING_ID)
    )


def _random_user_id(rng):
    return HOT_USER_ID if rng.random() < 1 / 3 else rng.choice(USER_IDS)


def _with_duplicates(rng, rows):
    rows = list(rows)
    return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)


def _generate_listings(rng):
    for listing_id in LISTING_IDS:
        if listing_id % 2 == 0:
            yield listing_id, 1, "Harbour", 2, 100.0, 4.8
        else:
            yield (
                listing_id,
                _maybe_edge_case(rng, rng.randint(0, 1), None, 2),
                rng.choice(NEIGHBOURHOODS),
                _maybe_edge_case(rng, rng.randint(1, 4), None, 0, 10, 11),
                (
                    rng.choice(PRICES)
                    if rng.random() < 0.3
                    else float(rng.randint(95, 105))
                ),
                rng.choice(RATINGS) if rng.random() < 0.3 else 4.8,
            )


def _generate_listing_lines(rng):
    update_lines = [
        f"{rng.randint(1, 12)},1,Harbour,2,{rng.choice(['100.0', '130', ''])},4.8"
        for _ in range(25)
    ]
    for line_id, text in enumerate(CSV_LINES + update_lines):
        file_index = line_id // 4
        yield line_id, f"delivery-{file_index}.csv", datetime(
            2025, 1, 1 + file_index * 5 % 7
        ), text
    yield 1000, "Delivery-0.csv", datetime(2024, 1, 1), ""


def _generate_guests(rng):
    for user_id in [*USER_IDS[:-4], 500, 501]:
        last_date = _maybe_edge_case(
            rng, date(2023, 12, rng.randint(1, 31)), None, date(2026, 1, 1)
        )
        yield user_id, _maybe_edge_case(rng, rng.randint(1, 6), None, 0, 900), last_date


def _generate_bookings(rng):
    hot_user_booking_nums = [*range(1, 140), *range(260, 290), 2_000_000_000]
    for user_id in USER_IDS[:20] + USER_IDS[23:]:
        for booking_num in (
            hot_user_booking_nums
            if user_id == HOT_USER_ID
            else range(1, rng.randint(2, 8))
        ):
            if rng.random() < 0.92:
                price = _maybe_edge_case(rng, 100.0, None, 0.0, 240.5)
                avg_price = _maybe_edge_case(
                    rng, 100.0, None, 100.0005, float(rng.randint(50, 300))
                )
                days_since_last = rng.randint(0, 200) if booking_num > 1 else 0
                yield user_id, booking_num, _maybe_edge_case(
                    rng, _random_listing_id(rng), None
                ), price, days_since_last, avg_price


def _generate_booking_events(rng):
    for event_id in rng.sample(range(10**6), 400):
        booked_at = datetime(2024, 3, 30) + timedelta(hours=13 * rng.randint(0, 120))
        delay = timedelta(
            hours=rng.choice([-5, 0, 24, 24, 900]), seconds=rng.randint(0, 1)
        )
        fields = [
            _random_user_id(rng),
            _random_listing_id(rng),
            float(rng.randint(0, 300)),
            booked_at,
        ]
        fields = [None if rng.random() < 0.04 else field for field in fields]
        yield event_id, *fields, booked_at + delay, (
            "line\n" * 900 if event_id % 50 == 0 else None
        )


def _generate_example_keys(rng, count):
    keys = set()
    for _ in range(count):
        user_id = _random_user_id(rng)
        frequency = rng.choice(
            [1, 62, 63, 64, 65, 128, 200, 300, 2**31 - 1]
            if user_id == HOT_USER_ID
            else range(-1, 7)
        )
        data_set = rng.choice(["training", "training", "scoring"])
        keys.add(
            (
                user_id,
                _random_listing_id(rng),
                rng.randint(0, int(data_set == "training")),
                frequency,
                data_set,
            )
        )
    return sorted(keys)


def _generate_offers(rng):
    for user_id, listing_id, label, frequency, data_set in _generate_example_keys(
        rng, 400
    ):
        recency = _maybe_edge_case(rng, rng.randint(0, 100), None, -1, 33, 66, 100)
        monetary = _maybe_edge_case(
            rng, float(rng.randint(0, 400)), None, -7.5, 150.0, 500.0, 1000.0
        )
        yield user_id, listing_id, label, recency, frequency, monetary, rng.randint(
            1, 3
        ), data_set


def _generate_feature_log(rng):
    for key in _generate_example_keys(rng, 120):
        features = (
            KNOWN_FEATURES[:-1]
            + OTHER_FEATURES
            + [("listing", "place", f"only in {key[-1]}")]
        )
        for feature in rng.sample(features, rng.randint(1, 8)):
            yield *key, *feature, _maybe_edge_case(
                rng, rng.choice([1.0, rng.random()]), None, 0.0, 1e-12
            )


def _generate_libsvm_rows(rng):
    for row_id in range(300):
        indexes = sorted(rng.sample(range(1, 12), rng.randint(1, 4)))
        text = (
            " ".join(f"{index}:{rng.choice([1.0, 0.5])}" for index in indexes)
            + " 13:0.0"
        )
        if row_id < 2 * len(LIBSVM_TEXTS):
            text = LIBSVM_TEXTS[row_id // 2]
        data_set = ("training", "scoring")[row_id % 2]
        label = int(data_set == "training" and indexes[0] < 3)
        yield 2**60 + row_id, _random_user_id(rng), _random_listing_id(
            rng
        ), label, 1, data_set, text


def _generate_libsvm_lines(rng):
    lines = [
        (split, text)
        for split in ("training", "scoring")
        for text in (None, " ", "# note", "1 1:1", "9" * 30)
    ]
    for row_id, *_, data_set, tokens in make_edge_case_rows(tables.LIBSVM_ROWS):
        text = _maybe_edge_case(
            rng,
            f"{row_id} {tokens}",
            f"{row_id}.0  {tokens}",
            f"{row_id} 1:0.25",
            str(row_id),
            tokens,
        )
        lines += [
            (_maybe_edge_case(rng, data_set, "scoring"), text)
        ] * _maybe_edge_case(rng, 1, 0, 3)
    return (
        (line_id, data_set, "part-0", text)
        for line_id, (data_set, text) in enumerate(lines)
    )


def _generate_score_log(rng):
    keys = {
        (_random_user_id(rng), _random_listing_id(rng), rng.choice([1, 1, 2, 5, 9]))
        for _ in range(700)
    }
    for user_id, listing_id, run_no in sorted(keys):
        score = _maybe_edge_case(
            rng, rng.randint(0, 4) / 4 if run_no == 1 else rng.random(), None, 0.0, 1.0
        )
        label = (
            0
            if run_no == 5
            else _maybe_edge_case(rng, int(rng.random() < (score or 0.1)), None)
        )
        yield user_id, listing_id, run_no, score, label
    yield HOT_USER_ID, HOT_LISTING_ID, 10, None, 1


def _generate_model_terms(rng):
    for index, feature in enumerate(
        [("intercept", "intercept", "intercept"), *KNOWN_FEATURES]
    ):
        yield index, *feature, rng.uniform(-1, 1), [
            rng.uniform(-0.4, 0.4) for _ in range(10)
        ]


def make_edge_case_rows(table):
    """Generate edge-case rows for an input table, with deterministic values and order."""
    generators = {
        tables.LISTINGS: _generate_listings,
        tables.LISTING_LINES: _generate_listing_lines,
        tables.GUESTS: _generate_guests,
        tables.BOOKINGS: _generate_bookings,
        tables.BOOKING_EVENTS: _generate_booking_events,
        tables.OFFERS: _generate_offers,
        tables.FEATURE_LOG: _generate_feature_log,
        tables.LIBSVM_ROWS: _generate_libsvm_rows,
        tables.LIBSVM_LINES: _generate_libsvm_lines,
        tables.SCORE_LOG: _generate_score_log,
        tables.MODEL_TERMS: _generate_model_terms,
    }
    rng = random.Random(table.name)
    rows = (
        _with_duplicates(rng, generators[table](rng))
        if table.repeats_on
        else list(generators[table](rng))
    )
    rng.shuffle(rows)
    return rows


def make_null_filled_rows(table):
    """Return a few of the table's rows with every nullable column set to null and ``days_since_last`` set to 0."""
    required_columns = {
        tables.LISTINGS: ["listing_id"],
        tables.LISTING_LINES: ["line_id", "file_name", "exported_at"],
        tables.GUESTS: ["user_id"],
        tables.BOOKINGS: ["user_id", "booking_num"],
        tables.BOOKING_EVENTS: ["event_id", "received_at"],
        tables.OFFERS: [*tables.OFFERS.repeats_on, "segment"],
        tables.FEATURE_LOG: [*tables.OFFERS.repeats_on, "feature_class"],
        tables.LIBSVM_ROWS: [*tables.OFFERS.repeats_on, "row_id"],
        tables.LIBSVM_LINES: ["line_id", "data_set", "file_name"],
        tables.SCORE_LOG: tables.SCORE_LOG.repeats_on,
    }
    if table is tables.MODEL_TERMS:
        return [min(make_edge_case_rows(table))]
    columns = StructType.fromDDL(table.schema).names
    defaults = {"days_since_last": 0}
    return [
        [
            value if column in required_columns[table] else defaults.get(column)
            for column, value in zip(columns, row)
        ]
        for row in make_edge_case_rows(table)[:30]
    ]


def write_edge_case_tables(data_dir, files):
    for table in tables.ALL_TABLES:
        write_table(data_dir, table, make_edge_case_rows(table), files)
    return str(data_dir)
