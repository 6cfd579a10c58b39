"""Tests for contract amendments, using small tables with hand-calculated results."""

from datetime import date, datetime

from quarterlight.plans import contracts
from tests.building import assert_rows, booking, columns, contract, update

Q1, Q2 = date(2026, 1, 1), date(2026, 4, 1)


def test_history_drops_superseded_and_no_op_amendments(spark, data_of):
    updates = [
        update(2, "2026-01-10", value=7),
        update(1, "2026-01-10", value=6),
        update(3, "2026-02-01", value=7),
        update(4, "2026-03-01", value=None),
    ]
    data = data_of(customer_contracts=[contract(value=5)], contract_updates=updates * 2)
    history = contracts.contract_history(spark, data).orderBy("version_no")
    increased_at = datetime(2026, 1, 10)
    cleared_at = datetime(2026, 3, 1)
    assert columns(
        history, "version_no", "contract_value_usd", "valid_from", "valid_to"
    ) == [
        (1, 5, None, increased_at),
        (2, 7, increased_at, cleared_at),
        (3, None, cleared_at, None),
    ]


def test_bookings_join_contract_terms_as_of_booking_date(spark, data_of):
    data = data_of(
        customer_contracts=[contract()],
        contract_updates=[
            update(1, "2026-02-10 23:59", region="AP"),
            update(2, "2026-02-10 23:59", region="EU", segment=None),
        ],
        daily_bookings=[
            booking("2026-02-09"),
            *[booking("2026-02-10", amount=10)] * 2,
            booking(account="stranger", amount=None, target=0),
        ],
    )
    assert_rows(
        contracts.bookings_by_segment_as_of(spark, data),
        (Q1, "NA", "enterprise", 1, 100, 200, 0.5),
        (Q1, "EU", "unknown", 2, 20, 400, 0.05),
        (Q1, "unknown", "unknown", 1, 0, 0, None),
    )


def test_value_bridge_reconciles_with_region_change_and_null_value(spark, data_of):
    data = data_of(
        customer_contracts=[
            contract("mover", "NA", 100),
            contract("blank", "NA", 40),
            contract("shrinks", "NA", 30),
            contract("still", "EU", 7),
        ],
        contract_updates=[
            update(1, "2026-01-05", "mover", region="AP", value=999),
            update(2, "2026-03-31 23:59", "mover", region="EU", value=120),
            update(3, "2026-02-01", "blank", value=None),
            update(4, "2026-02-01", "shrinks", value=25),
            update(5, "2026-02-01", "won", value=9),
            update(6, "2026-04-01", "blank", value=50),
        ],
    )
    # Metric columns: accounts, opening, new, moved in, expansion, contraction, unknown,
    # moved out, net change, closing.
    assert_rows(
        contracts.contract_value_bridge(spark, data),
        (Q1, "NA", 3, 170, 9, 0, 0, 5, -40, 100, -136, 34),
        (Q1, "EU", 1, 7, 0, 100, 20, 0, 0, 0, 120, 127),
        (Q2, "NA", 1, 34, 0, 0, 0, 0, 50, 0, 50, 84),
    )
