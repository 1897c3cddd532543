import numpy as np
import pytest

from feedtally.operators.regression import with_fitted_values
from tests.builders import make_df
from tests.compare import collect_rows

GROUPS = {
    "ordinary": [
        (2, 700, 9),
        (5, 900, 30),
        (9, 4_000, 41),
        (14, 3_000, 90),
        (20, 9_000, 95),
    ],
    "collinear": [(2, 600, 5), (3, 900, 9), (7, 2_100, 10)],
    "constant": [(2, 600, 5), (2, 600, 9)],
    "constant first": [(2, 600, 5), (2, 700, 9), (2, 900, 10)],
    "single": [(2, 600, 5)],
}


def test_fitted_values_match_least_squares_including_rank_deficient_groups(
    spark, any_limits
):
    rows = [(name, *point) for name, points in GROUPS.items() for point in points]
    fitted_rows = collect_rows(
        with_fitted_values(
            make_df(spark, rows, "group", "x", "y", "target"),
            ["group"],
            ["x", "y"],
            "target",
        )
    )
    for name, points in GROUPS.items():
        design_matrix = np.array([(1, x, y) for x, y, _ in points])
        target = [t for *_, t in points]
        expected = (
            design_matrix @ np.linalg.lstsq(design_matrix, target, rcond=1e-12)[0]
        )
        assert [row[-1] for row in fitted_rows if row[0] == name] == pytest.approx(
            expected
        )
