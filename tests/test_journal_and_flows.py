"""Hand-worked cases of the journal's filters, late uploads, stock balance and dashboards."""

from __future__ import annotations

from datetime import date

from shoptally.plans import directory, history, journal
from tests.builders import money, tables, utc


def _day(spark):
    return tables(
        spark,
        receipts=[{"id": 1, "branch_id": 1, "total_amount": money(100), "sale_date": utc(2025, 3, 1, 4), "receipt_number": "TG-000001"},
                  {"id": 2, "branch_id": 1, "total_amount": money(50), "sale_date": utc(2025, 3, 1, 6), "receipt_number": "TG-000002"},
                  {"id": 3, "branch_id": 2, "total_amount": money(70), "sale_date": utc(2025, 3, 1, 19), "receipt_number": "KD-000003"}],
        refunds=[{"id": 9, "original_sale_id": 1, "branch_id": 1, "refund_amount": money(30), "return_number": "TG-RE-000009",
                  "created_at": utc(2025, 3, 1, 6)}])


def test_filters_choose_entries_without_renumbering(spark):
    t = _day(spark)

    def entries(**filters):
        return [(r.kind, r.document_id, r.entry_no, float(r.running_total))
                for r in journal.branch_journal(t, **filters).orderBy("branch_id", "day", "entry_no").collect()]

    first, second, back = ("sale", 1, 1, 100.0), ("sale", 2, 2, 150.0), ("refund", 9, 3, 120.0)
    other = ("sale", 3, 1, 70.0)  # 19:00 UTC is past midnight in the stores' zone
    assert entries() == [first, second, back, other]
    assert entries(branch_id=1, text=" tg-000001 ") == [first, back]
    assert entries(on=date(2025, 3, 2)) == [other]
    assert entries(start=date(2025, 3, 2)) == [other]
    assert entries(end=date(2025, 3, 1), text="re-") == [back]
    assert entries(branch_id=2, on=date(2025, 3, 1)) == []


def test_histories_take_branch_days_and_text(spark):
    t = _day(spark)

    def ids(df):
        return [r.id for r in df.orderBy("branch_id", "rank").collect()]

    assert ids(history.sales_history(t)) == [2, 1, 3]
    assert ids(history.sales_history(t, branch_id=1, limit=1)) == [2]
    assert ids(history.sales_history(t, on=date(2025, 3, 2))) == [3]
    assert ids(history.return_history(t, text=" tg-000001", start=date(2025, 3, 1), end=date(2025, 3, 1))) == [9]
    assert ids(history.return_history(t, text="KD-")) == []
    assert ids(history.return_history(t, end=date(2025, 2, 28))) == []


def test_dashboards_without_rows_or_rights(spark):
    staff = [{"id": 1, "role_id": 1}, {"id": 2, "role_id": 2}, {"id": 3, "role_id": 3, "branch_id": 1}, {"id": 4, "role_id": 7}]
    got = directory.staff_dashboards(_day(spark).with_tables(staff=tables(spark, staff=staff).staff), utc(2025, 3, 2))
    assert [(r.staff_id, None if r.revenue_30d is None else float(r.revenue_30d), r.receipts_found) for r in got.orderBy("staff_id").collect()] == [
        (1, 190.0, 3), (2, 0.0, 3), (3, None, 2), (4, None, None)]
