"""A full set of synthetic input tables covering the edge cases their schemas allow."""

import random
from datetime import datetime
from urllib.parse import quote, quote_plus

from parcelval.schema import FORM_FIELDS, REQUIRED_COLUMNS
from parcelval.sources.delivered_files import RAW_COLUMNS
from parcelval.sources.tables import STANDARD_DISTRICTS
from tests.building import at, make_csv_content, make_listing_file, make_varied_listings

_INVALID_VALUES = [None, "", " ", "NA", "nan", "7,5", "12d", "1e999"]
_EDGE_NUMBERS = ["-0", "0", "-3", " +1e2 ", "20", "5.", "1e-320", "4.0", "5000", "1e12"]
_WORDS = ["land", "all", "Cam Le", "cam le", 'O\'Dear "x"\\', "a\nb"]
_EDGE_CASE_TEXTS = _INVALID_VALUES + _EDGE_NUMBERS + _WORDS
_DISTRICT_NAMES = [name for name, _, _ in STANDARD_DISTRICTS]
_EDGE_TIMESTAMPS = [
    datetime.min,
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2026, 3, 8, 2, 30),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Build tables with full-range 64-bit IDs, ties, duplicates, nulls and extreme timestamps.

    Keys are skewed, with about a third of the rows on a single hot key.
    """
    rng = random.Random(seed)
    session_ids, source_ids, file_ids = (
        _random_ids(rng, count) for count in (25, 6, 14)
    )
    session_ids += session_ids[:1] * 12
    source_ids += source_ids[:1] * 3
    districts = [*STANDARD_DISTRICTS[1:], ("all", 9, "Tất cả"), ("Empty", -1, "")]
    return {
        "districts": [
            {"district": n, "district_code": c, "label": x} for n, c, x in districts
        ],
        "listings": [
            row
            | {
                "listing_id": key,
                "posted_at": _maybe_replace(
                    rng, row["posted_at"], [None, *_EDGE_TIMESTAMPS]
                ),
            }
            for key, row in zip(
                _random_ids(rng, 400), _random_listings(rng, 400), strict=True
            )
        ],
        "listing_files": [
            make_listing_file(key, _random_file_content(rng), rng.choice(source_ids))
            for key in file_ids
        ],
        "source_checks": [
            {
                "check_id": key,
                "source_id": rng.choice(source_ids),
                "checked_at": _random_timestamp(rng),
                "file_id": rng.choice([*file_ids, None, 404]),
                "modified_at": rng.choice([None, at(1), at(2), at(3)]),
            }
            for key in _random_ids(rng, 150)
        ],
        "quote_requests": _with_duplicates(
            rng,
            [
                _random_form(rng)
                | {
                    "request_id": key,
                    "session_id": rng.choice(session_ids),
                    "ts": _random_timestamp(rng),
                }
                | {"source_id": rng.choice([*source_ids, None, 404])}
                for key in _random_ids(rng, 300)
            ],
        ),
        "page_hits": _with_duplicates(
            rng, [_random_hit(rng, key, session_ids) for key in _random_ids(rng, 400)]
        ),
        "saved_sessions": [
            _random_saved_session(rng, key) for key in [*session_ids[:15], 404]
        ],
        "descent_trials": [
            {
                "trial_id": epochs,
                "learning_rate": 0.01,
                "epochs": epochs,
                "w_intercept": 1.0,
            }
            | dict.fromkeys(("w_area", "w_frontage", "w_road", "w_district"), 1e-7)
            for epochs in (-1, 0, 1, 777)
        ],
    }


def _random_ids(rng, count):
    return [
        -(2**63),
        2**63 - 1,
        0,
        *(rng.randrange(-(2**63), 2**63) for _ in range(count - 3)),
    ]


def _maybe_replace(rng, value, replacements):
    return value if rng.random() < 0.94 else rng.choice(replacements)


def _random_timestamp(rng):
    return _maybe_replace(rng, at(rng.randrange(12) * 30), _EDGE_TIMESTAMPS)


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=30) + rows[5:6] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _random_listings(rng, count):
    unpriced = {"price_million_vnd": "ask", "price_per_m2_million": None}
    return [
        row
        | {
            name: _maybe_replace(rng, row[name], _EDGE_CASE_TEXTS)
            for name in RAW_COLUMNS
        }
        | _maybe_replace(rng, {}, [unpriced])
        for row in make_varied_listings(count, rng.random())
    ]


def _random_file_content(rng):
    columns = [
        *REQUIRED_COLUMNS,
        *rng.sample(["property_type", "district", "note", ""], 2),
    ]
    rows = _random_listings(rng, rng.choice([0, 25, 60, 60, 90]))
    text = make_csv_content(
        rows, rng.sample(columns, len(columns)), rng.choice(["\n", "\r\n\r\n"])
    )
    variants = [
        text,
        "\ufeff" + text,
        text + text + "1,2",
        text.rstrip(),
        text + "," * 9,
        text[2:],
    ]
    return rng.choice(variants)


def _random_form(rng):
    valid_values = [
        str(rng.randrange(400, 90_000, 5) / 100),
        "4.45",
        "7.25",
        rng.choice(_DISTRICT_NAMES),
    ]
    form = {
        name: _maybe_replace(rng, x, _EDGE_CASE_TEXTS)
        for name, x in zip(FORM_FIELDS, valid_values, strict=True)
    }
    return form | {
        "algorithm": rng.choice(["linear", "best", None, "random_forest", ""])
    }


def _random_hit(rng, hit_id, session_ids):
    params = _random_form(rng) | {
        "predict": _maybe_replace(rng, "1", _EDGE_CASE_TEXTS),
        "rf_predict": "1",
    }
    encode = rng.choice([quote, quote_plus])
    query_parts = [
        f"{name}={encode(value)}" for name, value in params.items() if value is not None
    ]
    query_parts.append(
        _maybe_replace(
            rng, "", ["district=%E1%BA", "area%5Fm2", "district=%ED%A0%80%", "="]
        )
    )
    return {
        "hit_id": hit_id,
        "session_id": _maybe_replace(rng, rng.choice(session_ids), [None]),
        "ts": _random_timestamp(rng),
        "http_method": _maybe_replace(rng, "GET", ["POST", "post", "HEAD"]),
        "url_path": _maybe_replace(
            rng, rng.choice(["/linear/", "/analytics/"]), ["/", "/Linear/"]
        ),
        "url_query": rng.choice([None, "", "&&", *["&".join(query_parts)] * 4]),
    }


def _random_saved_session(rng, session_id):
    entries = [None, {}, {"area_m2": 7.35, "district": "Sơn Trà"}]
    return {
        "session_id": session_id,
        "saved_at": _random_timestamp(rng),
        "recent": _maybe_replace(
            rng, rng.choices(entries, k=rng.randrange(15)), [None]
        ),
        "last_linear": rng.choice(entries),
        "last_forest": rng.choice(entries),
    }
