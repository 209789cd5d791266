"""Tests that models retain all categories at any cardinality and are independent of the training cluster."""

import numpy as np
import pytest
from hearthmark.plans import preparation
from tests.compare import rows
from tests.made_up import make_valid_house, write_tables

NUM_NEIGHBORHOODS = 10_000


def make_synthetic_houses(num_rows: int, num_neighborhoods: int) -> list[dict]:
    areas = np.random.default_rng(0).uniform(500, 3000, num_rows).tolist()
    return [
        make_valid_house(
            house_id=i,
            neighborhood=f"n{i % num_neighborhoods:05}",
            gr_liv_area=area,
            sale_price=area * (99 + i % 7),
        )
        for i, area in enumerate(areas)
    ]


@pytest.fixture(scope="module")
def wide(tmp_path_factory) -> str:
    listings = [
        make_valid_house(listing_id=i, neighborhood=name)
        for i, name in enumerate(["n09999", "new", None])
    ]
    houses = make_synthetic_houses(10_500, NUM_NEIGHBORHOODS)
    return write_tables(
        tmp_path_factory.mktemp("wide"), houses=houses, listings=listings
    )


def test_one_hot_encoding_retains_all_categories(spark, wide):
    encoded = np.array(
        [inputs for _, _, inputs in rows(preparation.encode_listings(spark, wide))]
    )
    assert encoded.shape == (3, 16 + NUM_NEIGHBORHOODS + 6)
    assert [np.flatnonzero(vector[16:-6]).tolist() for vector in encoded] == [
        [9999],
        [],
        [0],
    ]
