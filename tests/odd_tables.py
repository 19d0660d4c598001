"""Small input tables of mostly edge-case values, with a third of the reviews duplicating a single row.

All data is synthetic, including the deliberately corrupted text, lines and files.
"""

import json
import random
from datetime import datetime, timezone

from tests.support import make_review

BOOK_IDS = [
    *map(str, range(1, 46)),
    "0087",
    "87",
    "99999999999",
    "é",
    "\U0001f4d6",
    "ａ",
    "\t",
]
USER_IDS = [*(f"u{i}" for i in range(40)), "U1", " u1", "\n", "\U0001f600", "ａ"]
BLANKS = [None, "", "  "]
TITLES = [
    *(f"Title {i}" for i in range(30)),
    "title 1",
    "Title 1 ",
    "Tab\there",
    "\x01\x7f",
    "\n",
    "Été",
]
AUTHORS = [
    *(
        {"author_id": str(i), "role": role}
        for i in range(16)
        for role in ("", "Editor")
    ),
    *({"author_id": blank, "role": None} for blank in BLANKS),
    None,
]
GENRES = ["fantasy", "Fantasy", "horror", "crime", *BLANKS]
DECIMALS = [
    "3.87",
    " 4.5 ",
    "0.00",
    "4\n",
    "+.5",
    "2.",
    "1e0",
    "1e999",
    "3,87",
    "NaN",
    "Infinity",
    "4d",
    "",
    None,
]
INTEGERS = [
    "7",
    "7",
    " 7.9",
    "+12",
    "\x0b3\t",
    "-2147483648",
    "2147483647",
    "2147483648",
    "1e3",
    ".7",
    "٣",
    "",
    None,
]
YEARS = [
    "2013",
    " 2013.7 ",
    "1800",
    "1799",
    "2025",
    "2026",
    "20137",
    "-350",
    "1999\r",
    "19\x0099",
    "n/a",
    "",
    None,
]
RATINGS = [
    *"1234554433",
    "3.5",
    " 4 ",
    "4.0",
    "5\n",
    "4e0",
    "1.005",
    "0",
    "5.5",
    "-1",
    "4,5",
    "NaN",
    "4f",
    "",
    None,
]
TEXTS = [
    *BLANKS,
    "\n",
    "\nfoo bar",
    " padded  twice ",
    "foo\tbar\r\n\r\nbaz ",
    "lone\rreturn",
    "a\x0bb\x0cc",
    "no break here",
    'say "hi", back\\slash\\',
    'inner "score": 4.50, and {"more": 1e3}',
    "a\nb,c,3,d",
    "#no comment",
    "Été à 2 \U0001f600",
    *(" ".join(["word"] * count) for count in (20, 21, 50, 51, 90)),
]
DATES = [
    "Tue Mar 04 21:07:09 -0800 2014",
    "Wed Mar 05 05:07:09 +0000 2014",
    "Mon Mar 31 23:30:00 -0700 2014",
    "Sun Jan 01 00:30:00 +0530 2017",
    "Mon Feb 29 12:00:00 +0000 2016",
    "Wed Dec 31 23:59:59 +0000 1969",
    "Fri Feb 30 10:15:00 -0800 2018",
    "Tue Foo 04 21:07:09 -0800 2014",
    "Tue Mar 04 25:07:09 -0800 2014",
    "Tue Mar 04 21:07:09 -0800 2014\n",
    "Wed May 25 22:05",
    "2019-05-03",
    "",
    None,
]
MALFORMED_LINES = [
    "",
    " \t",
    "{}",
    "17",
    "null",
    "[]",
    '[{"book_id": "1"}]',
    '{"book_id": "1", "tit',
    "{} {}",
    "{'a': 1}",
]
SEARCH_INPUTS = [
    *TITLES,
    *TEXTS,
    "1 TIT",
    "t t title\n2",
    "itle",
    "%",
    ".*",
    "été",
    "ete",
    "here, tab!",
    "title 1 2",
]
NOON = datetime(2024, 7, 1, 12, tzinfo=timezone.utc)


def make_edge_case_tables(seed=1):
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    books = [_make_book(rng, BOOK_IDS[4:]) for _ in range(150)]
    books += [
        {**book, field: _make_book(rng, BOOK_IDS)[field]}
        for book in books[:12]
        for field in list(book)[1:]
    ]
    reviews = [_make_review(rng) for _ in range(800)]
    reviews += [{**row, "rating": rng.choice(RATINGS)} for row in reviews[:100]]
    updated_reviews = [
        {**row, "rating": rng.choice(RATINGS)}
        for row in rng.choices(reviews[:40], k=80)
    ]
    reviews += [make_review("u7", "9", "4", "over and over", DATES[0])] * 450
    rng.shuffle(reviews)
    picks = [
        pick
        for profile in range(30)
        for pick in _make_picks(rng, profile, 60 if profile == 3 else profile % 8)
    ]
    requests = [
        {
            "request_id": i,
            "user_id": rng.choice([*USER_IDS[:25], *BLANKS, *["u7"] * 14]),
            "requested_at": NOON,
        }
        for i in range(60)
    ]
    return {
        "raw_books": [*books, *books[:10], {"book_id": "2", "title": " "}],
        "raw_reviews": reviews,
        "book_lines": _make_lines(
            rng, [_make_book(rng, [*BOOK_IDS[:20], "500", "501"]) for _ in range(60)]
        ),
        "review_lines": _make_lines(
            rng, [*updated_reviews, *[_make_review(rng) for _ in range(90)] * 2]
        ),
        "review_csv_files": _make_csv_files(rng),
        "served_books": _make_model_factors(
            rng, "book", rng.sample(BOOK_IDS[10:], 32) + BOOK_IDS[:10]
        ),
        "served_users": _make_model_factors(rng, "user", [*USER_IDS[5:], "silent"]),
        "reader_profiles": picks + picks[::7],
        "taste_profiles": picks[::-1] + picks[::5],
        "typed_titles": [
            {"entry_id": i, "text": text}
            for i, text in enumerate(SEARCH_INPUTS + ["title"] * 20)
        ],
        "saved_model_files": [],
        "user_requests": requests + requests[::5],
    }


def _random_list_or_none(rng, pool):
    return None if rng.random() < 0.1 else rng.choices(pool, k=rng.randrange(4))


def _make_book(rng, ids):
    return {
        "book_id": rng.choice([*ids, *BLANKS]),
        "title": rng.choice([*TITLES, *BLANKS]),
        "authors": _random_list_or_none(rng, AUTHORS),
        "average_rating": rng.choice(DECIMALS),
        "ratings_count": rng.choice(INTEGERS),
        "text_reviews_count": rng.choice(INTEGERS),
        "publication_year": rng.choice(YEARS),
        "description": rng.choice(TEXTS),
        "genres": _random_list_or_none(rng, GENRES),
    }


def _make_review(rng):
    user_id = "u7" if rng.random() < 0.3 else rng.choice([*USER_IDS, *BLANKS])
    book_id = "9" if rng.random() < 0.3 else rng.choice([*BOOK_IDS, *BLANKS])
    return make_review(
        user_id, book_id, *(rng.choice(pool) for pool in (RATINGS, TEXTS, DATES, DATES))
    )


def _make_lines(rng, records):
    def to_json_line(record):
        fields = [
            (name, value)
            for name, value in {**record, "shelf": {"rating": 9}}.items()
            if rng.random() < 0.95
        ]
        fields += [("Rating", rng.choice([True, None, [1], 2.5]))]
        rng.shuffle(fields)
        numeric_values = (
            {"1": 1, "4": 4, "7": 7, "9": 9, "3.5": 3.5, "2013": 2013}
            if rng.random() < 0.5
            else {}
        )
        payload = {
            name: numeric_values.get(value, value) if isinstance(value, str) else value
            for name, value in fields
        }
        return json.dumps(payload, ensure_ascii=rng.random() < 0.5)

    lines = [*map(to_json_line, records), *MALFORMED_LINES]
    rng.shuffle(lines)
    return [
        {"line_id": i, "file_name": f"{i // 40}.json", "line": text}
        for i, text in enumerate(lines, 1)
    ]


def _make_csv_files(rng):
    def format_field(value):
        if value is None or (rng.random() < 0.8 and not set(value) & set(',"\\\n')):
            return value or ""
        return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'

    def make_csv(num_rows):
        rows = (
            list(_make_review(rng).values())[: rng.choice([5, 5, 5, 5, 3, 4, 6])]
            for _ in range(num_rows)
        )
        return "user_id,book_id,rating,review_text,date_added\n" + "".join(
            ",".join(map(format_field, r)) + "\n" for r in rows
        )

    files = {
        "a/one.csv": make_csv(90),
        "a/no-last-line-feed.csv": make_csv(60)[:-1],
        "a/_SUCCESS": "",
        "b/header-only.csv": make_csv(0),
        "b/empty.csv": "",
        "b/one.csv.tmp": make_csv(5),
    }
    return [{"file_name": name, "content": text} for name, text in files.items()]


def _make_model_factors(rng, entity, ids):
    def make_vector():
        return [rng.choice([0, 0, 0.25, 0.5, 1]) for _ in range(20)]

    base_vector = make_vector()
    edge_cases = [
        None,
        None,
        None,
        [0.0] * 20,
        [0.0] * 20,
        [3 * value for value in base_vector],
        *[base_vector] * 13,
    ]
    vectors = edge_cases + [make_vector() for _ in ids[len(edge_cases) :]]
    rng.shuffle(vectors)
    rows = zip(rng.sample(range(3 * len(ids)), len(ids)), ids, vectors)
    return [
        {
            f"{entity}_index": index,
            f"{entity}_id": entity_id,
            "features": make_vector() if entity_id in ("u7", "9") else features,
        }
        for index, entity_id, features in rows
    ]


def _make_picks(rng, profile_id, count):
    ratings = [1.0, 2.5, 3.0, 4.0, 4.5, 5.0, 5.0, 5.0, 0.5, 3.3, float("nan"), None]
    return [
        {
            "profile_id": profile_id,
            "pick_no": pick_no,
            "title": rng.choice([*TITLES, "Unheard Of", "Titel 12", None, ""]),
            "rating": rng.choice(ratings),
            "submitted_at": NOON,
        }
        for pick_no in range(count, 0, -1)
    ]
