from itertools import accumulate
from random import Random

from feedtally.llm import cuts
from tests.compare import collect_rows
from tests.llm.corpus import make_typed_df


def test_cutoffs_minimize_distance_to_target_weight(spark, monkeypatch):
    monkeypatch.setattr(cuts, "BINS", 16)
    rng = Random(5)
    fractions = [0.0, 0.01, 0.3, 0.5, 0.99, 1.0]
    rows = [
        (
            part,
            rng.choice([0.0, 0.5, 1.0, rng.random(), rng.random()]),
            weight,
            weight * fraction,
        )
        for part, fraction in enumerate(fractions)
        for weight in rng.choices([0, 1, 7, 300], k=80)
    ]
    df = make_typed_df(
        spark, rows, "part int, position double, weight bigint, wanted double"
    )
    before_cutoff_df = df.join(cuts.find_weighted_cutoffs(df).frame, "part").filter(
        cuts.is_before_cutoff()
    )
    actual_weights = dict(collect_rows(before_cutoff_df.groupBy("part").sum("weight")))
    for part in range(len(fractions)):
        part_rows = [row for row in rows if row[0] == part]
        position_weights = [
            sum(row[2] for row in part_rows if row[1] == position)
            for position in sorted({row[1] for row in part_rows})
        ]
        target = sum(row[3] for row in part_rows)
        assert abs(actual_weights.get(part, 0) - target) == min(
            abs(total - target) for total in accumulate(position_weights, initial=0)
        )
