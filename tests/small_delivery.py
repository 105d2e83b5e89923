"""A minimal CSV delivery and the star schema rows expected from it."""

from datetime import date

from starloom.schemas import BRONZE, FEEDS
from starloom.sources.csv_feeds import FEED_FILES

# Synthetic data; all people are fictional.
LINES = dict(
    zip(
        FEEDS,
        [
            [
                "7,KU7, Ada ,Lind,s,,2024-02-01",
                "7,OLD,A,L,m,f,2020-01-01",
                ",KU0,No,Id,,,",
            ],
            ["1,CP-TE-T1,Tent,40,T,2020-01-01,", "2,CP-TE-T1,Tent,45,T,2024-01-01,"],
            [
                "ON1,t1,007,20250301,0,20250311,,2,60",
                "ON2,T9,GUEST,1,,,5,1,5",
                "not a sale",
            ],
            ["NASKU7,1990-05-04,female"],
            ["KU-7,DE"],
            ["CP_TE,Camp,Tents,Yes"],
        ],
        strict=True,
    )
)
EXPECTED_STAR_ROWS = [
    ("ON1", 2, 1, date(2025, 3, 1), None, date(2025, 3, 11), 120.0, 2, 60.0)
    + ("KU7", "Germany", "Female", date(1990, 5, 4), "T1", "Camp"),
    ("ON2", *[None] * 5, 5.0, 1, 5.0, *[None] * 6),
]


def write_delivery(output_dir, overrides=None):
    """Write the delivery's CSV files with per-feed line overrides, skipping feeds set to None."""
    for feed, lines in (LINES | (overrides or {})).items():
        if lines is not None:
            path = output_dir / FEED_FILES[feed]
            path.parent.mkdir(exist_ok=True)
            path.write_text("\n".join([",".join(BRONZE[feed].names), *lines, ""]))
    return str(output_dir)
