from feedtally.sinks.versioned import AppendTable
from feedtally.streaming.mirrors import keep_typed_mirror
from tests.builders import START
from tests.compare import collect_rows
from tests.streaming.recovery import simulate_crash_before_commit


def change(change_id, op, parcel_no, lsn, status=None):
    image_column = "before_image" if op == "d" else "after_image"
    origin = {"db_name": "depot", "table_name": "parcels", "lsn": lsn}
    image = {"parcel_no": parcel_no, "status": status}
    return {
        "change_id": change_id,
        "arrived_at": START,
        "op": op,
        "origin": origin,
        image_column: image,
    }


def test_only_newer_change_reinserts_deleted_row(spark, landing, job_settings):
    def run(settings, *changes):
        mirror_df = keep_typed_mirror(
            landing.deliver(*changes, table="parcel_changes"), settings
        )
        return collect_rows(mirror_df, "parcel_no", "status", "lsn")

    invalid_changes = [
        change(7, "t", "P1", 9),
        change(8, "c", "P1", None),
        change(9, "c", None, 9),
    ]
    first_batch = [
        change(1, "d", "P1", 5),
        change(2, "d", "P2", 5),
        change(3, "c", "P3", 1, "sent"),
    ]
    second_batch = [
        change(4, "u", "P1", 4, "older"),
        change(5, "c", "P2", 6, "newer"),
        change(6, "u", "P3", 1),
    ]
    assert run(job_settings, *first_batch, *first_batch, *invalid_changes) == [
        ("P3", "sent", 1)
    ]
    assert run(simulate_crash_before_commit(job_settings), *second_batch) == [
        ("P2", "newer", 6),
        ("P3", None, 1),
    ]

    quarantine_table = AppendTable(
        spark,
        job_settings.output_path("unusable_changes"),
        "change_id bigint, reason string",
    )
    assert collect_rows(quarantine_table.read()) == [
        (7, "bad_op"),
        (8, "no_origin"),
        (9, "no_key"),
    ]
