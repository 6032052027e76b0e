"""A small synthetic shop dataset of edge cases: mostly ties, duplicates and malformed rows."""

import math
import random
from datetime import timedelta
from pathlib import Path

from tests.support import millis, utc, write_shop

BOT_USER = 13
HOT_ITEM = 77
USERS = [BOT_USER, 0, -4, 2**40, *range(100, 150)]
ITEMS = [HOT_ITEM, 0, -9, 2**62, *range(1, 70)]
ORPHAN_ITEMS = [900, 901]
RARE_ITEMS = [800, 801]

# Synthetic examples of corrupted or unusual text.
EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "tab\t",
    "NULL",
    "#hash",
    "é",
    "é",
    "～",
    "\U0001f600",
    "Word",
    "word",
    "x" * 40_000,
    None,
]
EDGE_CASE_NUMBERS = [
    "unset",
    "",
    " 1",
    "1 ",
    "1\n",
    "+1",
    "-1",
    "1.0",
    "١",
    "007",
    "9" * 20,
    None,
]
MALFORMED_LINES = [
    "",
    "\r",
    "\r\r",
    " ",
    "timestamp,visitorid,event,itemid,transactionid",
    "timestamp,visitorid,event,itemid,transactionid\r",
    '"timestamp",visitorid,event,itemid,transactionid',
    "1,2,view,3,",
    "1,2,view,3,\r",
    "1,2,view,3,\r\r",
    "1,2,view,3,\n",
    '"1","2","addtocart","3",""',
    '1,2,transaction,3,"0"',
    "0001,2,transaction,3,9223372036854775807",
    "1,2,transaction,3,9223372036854775808",
    "9223372036854775808,2,view,3,",
    "0" * 30 + "5,2,view,3,",
    "1,2,view,3",
    "1,2,view,3,,",
    "1,2,View,3,",
    "1,,view,3,",
    '1,"",view,3,',
    "1, 2,view,3,",
    "-1,2,view,3,",
    "1,2,view,3,none",
    '"1,2",view,3,',
    '"1,2,view,3,',
    '1,2,""view"",3,',
    '1,2,view,3,"',
    "1,٢,view,3,",
    "7" * 50_000 + ",2,view,3,",
]


def write_edge_case_shop(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    properties = _generate_properties(rng)
    return write_shop(
        data_dir,
        visitor_events=_generate_events(rng),
        item_properties_a=properties[: len(properties) * 2 // 3],
        item_properties_b=properties[len(properties) // 2 :],
        category_tree=_generate_category_tree(),
        event_csv_lines=[
            (file_name, line_no, line)
            for file_name in ("a.csv", "", "dir/b=1 %.csv")
            for line_no, line in enumerate(MALFORMED_LINES, 1)
        ],
        live_events=_generate_live_events(rng),
        request_log=_generate_requests(rng),
        stored_scores=_generate_scores(rng),
        stored_neighbours=_generate_neighbours(rng),
        item_vectors=_generate_vectors(rng),
    )


def _skewed_choice(rng: random.Random, values: list):
    """Return the first value with probability 1/3, otherwise sample uniformly from all values."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 30
    rng.shuffle(rows)
    return rows


def _generate_events(rng: random.Random) -> list[tuple]:
    end_ms = millis("2015-09-18 12:30:59.999")
    boundaries_ms = [
        millis(ts) for ts in ("2015-09-01", "2015-09-15 12:30", "2015-08-19 12:30")
    ]
    event_types = (
        ["view"] * 5
        + ["addtocart"] * 3
        + ["transaction", "AddToCart", "view ", "", "a,\nb"]
    )

    def sample_timestamp() -> int:
        if rng.random() < 0.3:
            return rng.choice(boundaries_ms) + rng.choice(
                [-60_000, -1, 0, 1, 59_999, 60_000]
            )
        return rng.randint(millis("2015-08-01"), end_ms)

    def make_event(timestamp: int, user: int, item: int) -> tuple:
        return (
            timestamp,
            user,
            rng.choice(event_types),
            item,
            rng.choice([None, None, None, 0, 5]),
        )

    items = ITEMS + ORPHAN_ITEMS + RARE_ITEMS
    rows = [
        make_event(
            sample_timestamp(), _skewed_choice(rng, USERS), _skewed_choice(rng, items)
        )
        for _ in range(900)
    ]
    rows += [
        make_event(sample_timestamp(), user, rng.choice(items))
        for user in range(200, 260)
    ]
    rows += [
        (end_ms, 100, "addtocart", 70, None),
        (end_ms + 86_400_000, 101, "view", ORPHAN_ITEMS[0], None),
        (-1, 102, "view", 1, None),
        (millis("2015-09-05"), 300, "addtocart", 2, None),
    ]
    return _add_duplicates(rng, rows)


def _generate_properties(rng: random.Random) -> list[tuple]:
    start_ms = millis("2015-06-01")
    values_by_property = {
        "available": ["0", "1"] * 6 + ["3000000000", *EDGE_CASE_NUMBERS],
        "categoryid": [str(category) for category, _ in _generate_category_tree()]
        + ["555", *EDGE_CASE_NUMBERS],
        "790": EDGE_CASE_TEXTS,
        "6": EDGE_CASE_TEXTS,
        "Available": ["1"],
        "1010": EDGE_CASE_TEXTS,
    }

    def sample_timestamp() -> int:
        return start_ms + rng.choice([0, 1, 59_999, 60_000, 86_400_000, 86_400_001])

    rows = [
        (sample_timestamp(), item, name, rng.choice(values_by_property[name]))
        for item in [*ITEMS, 70, 71]
        for name in rng.choices(list(values_by_property), k=10)
    ]
    rows += [(sample_timestamp(), HOT_ITEM, "888", text) for text in EDGE_CASE_TEXTS]
    rows += [
        (sample_timestamp(), item, f"r{name}", "v")
        for item in RARE_ITEMS
        for name in range(22)
    ]
    return _add_duplicates(rng, rows)


def _generate_category_tree() -> list[tuple]:
    roots = [(1, None), (2, None), (2**35, None)]
    chain = [(10, 1), *((category, category - 1) for category in range(11, 22))]
    orphans_and_cycles = [
        (30, 999),
        (31, 30),
        (40, 41),
        (41, 42),
        (42, 40),
        (43, 40),
        (50, 50),
    ]
    return [*roots, *chain, *orphans_and_cycles, (0, 2), (7, 0)]


def _random_timestamp(rng: random.Random):
    offset = timedelta(
        seconds=15 * rng.randrange(20), microseconds=rng.choice([0, 0, -1, 1])
    )
    return utc("2015-09-20 23:58") + offset


def _generate_live_events(rng: random.Random) -> list[tuple]:
    users = USERS[:35] + [700, 701]
    items = ITEMS + ORPHAN_ITEMS
    rows = [
        (
            rng.randrange(4),
            _random_timestamp(rng),
            _skewed_choice(rng, users),
            _skewed_choice(rng, items),
        )
        for _ in range(500)
    ]
    return _add_duplicates(rng, rows)


def _generate_requests(rng: random.Random) -> list[tuple]:
    endpoints = ["/recommendations"] * 3 + [
        "/recommendations_offline",
        "/recommendations_online",
    ]
    latencies = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -1.0,
        0.0,
        0.1,
        0.5,
        0.7,
        1.0,
        10.0,
        99.0,
    ]
    return [
        (
            request_id,
            _random_timestamp(rng),
            rng.choice([*endpoints, "/Recommendations"]),
            _skewed_choice(rng, [*USERS, 700, 702, None, None]),
            rng.choice([None, None, -3, 0, 1, 2, 3, 5, 11, 12, 60]),
            rng.choice(latencies),
        )
        for request_id in range(400)
    ]


def _generate_scores(rng: random.Random) -> list[tuple]:
    users = USERS[::2] + [200, 201]
    rows = [
        (_skewed_choice(rng, users), _skewed_choice(rng, ITEMS), rng.randrange(6) / 5)
        for _ in range(260)
    ]
    return _add_duplicates(rng, rows)


def _generate_neighbours(rng: random.Random) -> list[tuple]:
    rows = [
        (
            _skewed_choice(rng, ITEMS[:55]),
            rng.choice([None, *ITEMS[:30]]),
            rng.randrange(-2, 5) / 4,
        )
        for _ in range(400)
    ]
    return _add_duplicates(rng, rows)


def _generate_vectors(rng: random.Random) -> list[tuple]:
    def sample_vector() -> list[float]:
        return [rng.gauss(0, 1) for _ in range(50)]

    base_vector = sample_vector()
    valid_vectors = [sample_vector() for _ in range(60)] + [base_vector] * 30
    scaled_vectors = [
        [value * 2.0**power for value in base_vector] for power in (-100, -3, 4, 100)
    ]
    invalid_vectors = [[], [0.0] * 50, base_vector[:49], [*base_vector, 1.0]]
    invalid_vectors += [
        [invalid_value, *base_vector[1:]]
        for invalid_value in (math.nan, math.inf, None)
    ]
    vectors = valid_vectors + scaled_vectors + invalid_vectors
    return list(zip(rng.sample(range(-50, 2**40), len(vectors)), vectors, strict=True))
