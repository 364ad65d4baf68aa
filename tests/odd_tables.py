"""Generate small input tables covering the edge cases allowed in real data.

All names, card numbers and malformed lines are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

EDGE_CASE_BRANDS = [
    "Hot Mart",
    "",
    "NULL",
    'Say "Cheese"',
    "Fish, Chips \\ Co",
    "Café Uno",
    "Café Uno",
    "CAFÉ  UNO ",
    "Ｚ Wide",
    "\U0001f35c Noodles",
    "商店",
    "Bus|Rail",
    "Long " * 300,
]
BRANDS = [
    *EDGE_CASE_BRANDS,
    *[f"Shop {letter * 3}" for letter in "abcdefghijklmnopqrstuvwxyz"],
]
PARTIES = [
    "pooled",
    "",
    "0000000007",
    "0000000007 ",
    "C|9",
    "party_id",
    *[f"{n:010d}" for n in range(100, 170)],
]

# IDs have gaps, do not follow name order, overlap between the two maps, and exceed int32 and 53-bit double precision.
BRAND_IDS = [
    5,
    2**40,
    -3,
    2**62 + 1,
    2**62,
    0,
    *range(300, 300 - 7 * (len(BRANDS) - 6), -7),
]
CUST_IDS = [
    2**33,
    5,
    -8,
    2**62 + 3,
    2**62 + 2,
    0,
    *range(300, 300 - 3 * (len(PARTIES) - 6), -3),
]
UNMAPPED_ID = 999

COUNTS = [1.0, 1.0, 1.0, 2.0, 2.0, 3.0, 7.0, 12.0, 0.5, 0.0, -0.0, -2.0]
VALID_COUNT_STRINGS = [
    "1",
    "2",
    "3.00",
    " 3",
    "+3 ",
    "003",
    "3.0E+00",
    "4.",
    ".5",
    "-1",
    "0",
    "25e-2",
    "1e-999",
]
INVALID_COUNT_STRINGS = [
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "3,5",
    "3d",
    "0x3",
    '"3"',
    "1e999",
    "٣",
    "\t3",
    "1_0",
    ".",
    "3e",
]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    credit_rows = _feed_rows(rng, 900)
    return {
        "feed_lines": _feed_lines(rng),
        "credit_txns": [
            (party, rng.choice(["0742", "742", "", None]), *rest)
            for party, *rest in credit_rows
        ],
        "debit_txns": _feed_rows(rng, 300),
        "allow_list": list(enumerate(_allow_list_lines())),
        "party_map": list(zip(CUST_IDS, PARTIES))[:-6],
        "brand_map": list(zip(BRAND_IDS, BRANDS))[:-3],
        "interactions": _interactions(rng),
        "customer_factors": _vectors(rng, [*CUST_IDS[:12], *CUST_IDS[20:], 12345]),
        "brand_factors": _vectors(rng, [*BRAND_IDS[:6], *BRAND_IDS[8:], 54321]),
        "saved_rankings": [
            (cust_id, brand_id, pos)
            for cust_id in CUST_IDS[:55]
            for pos, brand_id in enumerate(
                rng.sample([*BRAND_IDS, UNMAPPED_ID], rng.choice([1, 2, 12, 25, 40]))
            )
        ],
    }


def _skewed_choice(rng: random.Random, values: list) -> object:
    """Return the first value with probability 1/3, otherwise sample uniformly from all values."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _allow_list_lines() -> list[str]:
    edge_cases = [
        "",
        "  ",
        "no separator",
        "G1|Hot Mart|listed twice",
        "G2|hot mart",
        "G2| Shop zzz",
        "G3|Nobody Knows",
    ]
    return [*[f"G1|{name}" for name in BRANDS[:19]], *edge_cases]


def _feed_rows(rng: random.Random, n_rows: int) -> list[tuple]:
    rows = []
    for _ in range(n_rows):
        txn_date = date(2024, 1, 1) + timedelta(
            days=rng.choice([0, 6, 7, 30, 31, 59, 200, 272, 273, 274, 364, 365])
        )
        delay = timedelta(
            days=rng.choice([-3, 0, 1, 1, 7, 8, 100]), seconds=rng.choice([0, 86_399])
        )
        rows.append(
            (
                _skewed_choice(rng, [*PARTIES, None, f"stranger {rng.randrange(9)}"]),
                _skewed_choice(
                    rng, [*BRANDS, None, "hot mart", f"Stall {rng.randrange(30)}"]
                ),
                rng.choice(
                    [*COUNTS, *COUNTS, 1e12, None, math.nan, math.inf, -math.inf]
                ),
                "valid" if txn_date.month > 9 else "train",
                txn_date if rng.random() > 0.05 else None,
                datetime.combine(txn_date, datetime.min.time()) + delay,
            )
        )
    late_duplicates = [(*row[:-1], row[-1] + timedelta(days=300)) for row in rows[:40]]
    return [*rows, *rows[:20], *late_duplicates]


def _feed_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for line_id in range(900):
        feed = rng.choice(["credit", "debit"])
        split = rng.choice(["train", "train", "valid"])
        count = rng.choice(
            INVALID_COUNT_STRINGS if rng.random() < 0.15 else VALID_COUNT_STRINGS
        )
        fields = [
            _skewed_choice(rng, PARTIES),
            *["5411"] * (feed == "credit"),
            _skewed_choice(rng, BRANDS),
            count,
        ]
        line = "|".join(fields)
        malformed = [
            "",
            "   ",
            "party_id|brand|txn",
            "party_id",
            ";".join(fields),
            "|".join(fields[:-1]),
            f"{line}|x|y",
        ]
        file_name = rng.choice(["a.txt", "_b 1+1%2F.txt", "déjà/vu=*.txt", "007", ""])
        lines.append(
            (
                line_id,
                feed,
                split,
                file_name,
                rng.choice(malformed) if rng.random() < 0.15 else line,
            )
        )
    return lines


def _interactions(rng: random.Random) -> list[tuple]:
    rows = []
    for cust_id in [*CUST_IDS, UNMAPPED_ID]:
        for split in ("train", "valid"):
            size = (
                len(BRAND_IDS) - 1
                if cust_id == CUST_IDS[0]
                else rng.choice([0, 1, 2, 5, 9, 24, 30])
            )
            brands = set(rng.sample([*BRAND_IDS[1:], UNMAPPED_ID], size)) | set(
                BRAND_IDS[:1] if size > 1 else ()
            )
            validation_only = {BRAND_IDS[9]} if split == "train" else set()
            rows += [
                (split, cust_id, brand_id, rng.choice(COUNTS))
                for brand_id in sorted(brands - validation_only)
            ]
    isolated_chain = [
        ("train", 2000 + n, 3000 + n + step, 3.5) for n in range(12) for step in (0, 1)
    ]
    return [
        *rows,
        *isolated_chain,
        ("train", 4000, 4000, 1e12),
        ("train", 4001, 4001, 0.0),
        ("valid", 4002, 4002, 1.0),
    ]


def _vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Generate vectors where about a third are identical and some are zero. Quantized values add more score ties."""

    def sample() -> list[float]:
        return [rng.randint(-2, 3) / 8 for _ in range(16)]

    duplicate = sample()
    return [
        (id_, [0.0] * 16 if n % 13 == 4 else duplicate if n % 3 == 0 else sample())
        for n, id_ in enumerate(ids)
    ]
