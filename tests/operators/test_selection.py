import pytest

from feedtally.operators import envelopes
from feedtally.operators.selection import Fleet, TableSelection
from feedtally.sources.tables import read_table
from tests.builders import capture_job, message
from tests.compare import collect_rows

NAMES = [
    "audit.items",
    "public.Items",
    "public.items",
    "public.items_old",
    "public_old.items",
]


@pytest.fixture(scope="module")
def events(feed_of):
    sources = (dict(zip(("schema", "table"), name.split("."))) for name in NAMES)
    return envelopes.get_change_events(
        feed_of(*(message(**source) for source in sources))
    )


def make_fleet(spark, tables, *jobs):
    return Fleet(read_table(spark, tables(capture_jobs=jobs), "capture_jobs"))


@pytest.mark.parametrize(
    ("chosen", "expected"),
    [
        (TableSelection(), ["public.Items", "public.items", "public.items_old"]),
        (TableSelection("Shop"), []),
        (TableSelection("shop", schemas=None), NAMES),
        (TableSelection(schemas=[]), []),
        (TableSelection(tables=[]), []),
        (TableSelection(tables=["public.items"]), ["public.items"]),
        (TableSelection(schemas=None, tables=["public.*"]), NAMES[1:]),
        (
            TableSelection(schemas=None, tables=["audit|public.items", "("]),
            ["public.items"],
        ),
        (
            TableSelection(schemas=None, tables=[r"\Qaudit.items", "a)|(.*"]),
            ["audit.items"],
        ),
        (TableSelection(tables=["(?x) public.Items  # the old one"]), ["public.Items"]),
    ],
)
def test_patterns_require_full_match_and_invalid_patterns_match_nothing(
    spark, events, chosen, expected
):
    selected = collect_rows(
        events.filter(chosen.allows(spark)), "schema_name", "table_name"
    )
    assert [".".join(name_parts) for name_parts in selected] == expected


def test_each_job_applies_its_own_include_lists(spark, tables, feed_of, any_limits):
    fleet = make_fleet(
        spark,
        tables,
        capture_job(1, "a"),
        capture_job(2, "b", [None, "audit"], []),
        capture_job(3, "c", ["public"], [None, "[", "items"]),
        capture_job(4, "d", ["public"], ["[", "public.*", ".*items"]),
    )
    events_df = fleet.with_settings(
        envelopes.get_change_events(
            feed_of(*(message(job_id=job_id) for job_id in range(1, 6)))
        )
    )
    verdicts = [
        verdict
        for _, verdict in collect_rows(events_df.select("job_id", fleet.verdict()))
    ]
    assert verdicts == [
        "selected",
        "schema_excluded",
        "table_excluded",
        "selected",
        "no_job",
    ]


def test_non_iana_time_zones_fall_back_to_utc(spark, tables):
    zones = [
        "Asia/Kathmandu",
        "EST",
        "asia/kathmandu",
        "PST",
        "+08:00",
        "Local/Default",
        "",
        None,
    ]
    fleet = make_fleet(
        spark,
        tables,
        *(
            capture_job(job_id, str(job_id), zone=zone)
            for job_id, zone in enumerate(zones)
        ),
    )
    jobs_df = fleet.with_settings(spark.range(len(zones) + 1).toDF("job_id"))
    assert [zone for _, zone in collect_rows(jobs_df, "job_id", "zone_name")] == zones[
        :2
    ] + ["UTC"] * (len(zones) - 1)


def test_fleet_supports_large_job_counts(spark, tables, crowded):
    fleet = make_fleet(
        spark, tables, *(capture_job(job_id, f"db{job_id}") for job_id in range(12_000))
    )
    assert collect_rows(
        fleet.with_settings(spark.range(11_999, 12_000).toDF("job_id")), "job_db_name"
    ) == [("db11999",)]
