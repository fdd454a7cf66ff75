"""Synthetic films whose revenue correlates with popularity and rating, and whose overview correlates with genre."""

import math
from datetime import date
from random import Random

from tests.rows import make_film

GENRE_EFFECTS = {28: 0.8, 12: 0.4, 18: -0.5, 53: 0.0}
# IDs of films whose revenue is recorded in thousands.
IDS_SCALED_IN_THOUSANDS = range(7, 3000, 100)


def generate_realistic_films(seed: int = 2) -> list[dict]:
    rng, films = Random(seed), []
    for film_id in range(3000):
        genre_id, popularity_z, rating_z = (
            rng.choice(list(GENRE_EFFECTS)),
            rng.gauss(),
            rng.gauss(),
        )
        revenue = math.exp(
            15
            + 1.2 * popularity_z
            + 0.6 * rating_z
            + GENRE_EFFECTS[genre_id]
            + rng.gauss(0, 0.7)
        )
        words = [
            f"w{rng.choice([genre_id, *GENRE_EFFECTS])}x{rng.randrange(9)}"
            for _ in range(12)
        ]
        films.append(
            make_film(
                film_id,
                genre_ids=[genre_id],
                overview=" ".join(words),
                release_date=date(2020 + film_id % 4, 1, 1),
            )
            | {
                "popularity": math.exp(2 + popularity_z),
                "vote_average": min(6 + rating_z, 10),
            }
            | {
                "revenue": int(revenue)
                // (1000 if film_id in IDS_SCALED_IN_THOUSANDS else 1)
            }
        )
    null_fields = dict.fromkeys(
        [
            "title",
            "release_date",
            "genre_ids",
            "popularity",
            "vote_average",
            "vote_count",
            "revenue",
        ]
    )
    edge_cases = [
        make_film(None),
        make_film(-1, **null_fields),
        make_film(-2, popularity=-1.0, revenue=0),
        films[0] | {"genre_ids": [10770, None]},
    ]
    return [*films, *films[:50], *edge_cases]
