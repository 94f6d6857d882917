"""Business constants of the retail warehouse, gathered in one frozen object.

Every rule that depends on the calendar, the tax rate, the shipping tariff or
a status domain reads it from a :class:`WarehouseConfig`, so a team can run the
same jobs against another extract by passing different settings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Campaign:
    """A dated promotion: percentage discount on lines, optional free shipping."""

    first_day: dt.date
    last_day: dt.date
    discount_pct: int
    free_shipping: bool


@dataclass(frozen=True)
class WarehouseConfig:
    # Reporting period (both days included) and the moment the extract was taken.
    first_day: dt.date = dt.date(2024, 1, 1)
    last_day: dt.date = dt.date(2025, 9, 30)
    cutoff: dt.datetime = dt.datetime(2025, 9, 30, 23, 59, 59)

    # VAT charged on the subtotal, and the subtotal from which shipping is free.
    tax_rate: str = "0.21"
    free_shipping_threshold: str = "45000.00"

    # Shipping tariff by province_id of the destination address.
    tariffs: tuple[tuple[int, str], ...] = ((1, "1200.00"), (2, "1500.00"), (3, "1500.00"), (4, "1800.00"))

    # Sales channels: id, code, display name. Channel 1 sells online, 2 in stores.
    channels: tuple[tuple[int, str, str], ...] = ((1, "ONLINE", "Online store"), (2, "OFFLINE", "Physical stores"))
    online_channel: int = 1
    store_channel: int = 2

    # Public holidays: no business day, no store opening.
    holidays: tuple[dt.date, ...] = (
        dt.date(2024, 1, 1), dt.date(2024, 5, 1), dt.date(2024, 12, 25),
        dt.date(2025, 1, 1), dt.date(2025, 5, 1), dt.date(2025, 12, 25),
    )

    # Dated campaigns: first day, last day, discount percentage, free shipping.
    campaigns: tuple[Campaign, ...] = (
        Campaign(dt.date(2024, 5, 13), dt.date(2024, 5, 15), 20, True),
        Campaign(dt.date(2025, 5, 12), dt.date(2025, 5, 14), 20, True),
        Campaign(dt.date(2024, 11, 4), dt.date(2024, 11, 6), 15, True),
        Campaign(dt.date(2024, 11, 29), dt.date(2024, 12, 1), 15, False),
    )

    # Gift-day run-ups: month, label and days before the month's third Sunday.
    runups: tuple[tuple[int, str, int], ...] = ((6, "june", 10), (8, "august", 7), (10, "october", 10))

    # Yearly seasons as (label, first month, first day, last month, last day).
    seasons: tuple[tuple[str, int, int, int, int], ...] = (
        ("back_to_school", 2, 15, 3, 10),
        ("festive", 12, 10, 12, 24),
        ("year_end", 12, 26, 12, 31),
    )

    # Window in which carriers delivered late.
    carrier_delay: tuple[dt.date, dt.date] = (dt.date(2024, 7, 1), dt.date(2024, 8, 31))

    # Status domains, matched exactly.
    sale_statuses: tuple[str, ...] = ("PAID", "FULFILLED")
    order_statuses: tuple[str, ...] = ("CREATED", "PAID", "CANCELLED", "FULFILLED", "REFUNDED")
    customer_statuses: tuple[str, ...] = ("A", "I")
    product_statuses: tuple[str, ...] = ("A", "I")
    currencies: tuple[str, ...] = ("ARS",)
    countries: tuple[str, ...] = ("AR",)
    payment_methods: tuple[str, ...] = ("CASH", "CARD", "TRANSFER", "GATEWAY")
    payment_statuses: tuple[str, ...] = ("PENDING", "PAID", "FAILED", "REFUNDED")
    shipment_statuses: tuple[str, ...] = ("READY", "SHIPPED", "DELIVERED", "CANCELLED")

    # Valid (order, first payment, first shipment or None) status combinations.
    state_combinations: tuple[tuple[str, str, str | None], ...] = (
        ("CREATED", "PENDING", None),
        ("CANCELLED", "FAILED", None),
        ("CANCELLED", "REFUNDED", "CANCELLED"),
        ("PAID", "PAID", "READY"),
        ("PAID", "PAID", "SHIPPED"),
        ("FULFILLED", "PAID", "DELIVERED"),
        ("FULFILLED", "PAID", None),
        ("REFUNDED", "REFUNDED", "DELIVERED"),
        ("REFUNDED", "REFUNDED", None),
    )

    # Payment methods each channel accepts.
    channel_methods: tuple[tuple[int, tuple[str, ...]], ...] = (
        (1, ("CARD", "GATEWAY")),
        (2, ("CASH", "CARD", "TRANSFER")),
    )

    # Store opening: weekdays Monday (0) to Saturday (5), hours 10 to 20 inclusive.
    store_open_weekdays: tuple[int, ...] = (0, 1, 2, 3, 4, 5)
    store_first_hour: int = 10
    store_last_hour: int = 20

    # Store payments must land within this many seconds of the order.
    store_payment_seconds: int = 300

    # Tolerance of the source arithmetic rules (a difference equal to it passes).
    amount_tolerance: str = "0.01"

    # Customer addresses have ids above this value; lower ids belong to stores.
    store_address_max_id: int = 1000

    # Days of silence before a customer counts as dormant, or as inactive.
    dormant_after_days: int = 120
    dormant_signup_days: int = 180
    inactive_after_days: int = 90

    # Parcels paid before this hour of a business day leave the same day.
    dispatch_cutoff_hour: int = 13

    # Surveys: days after delivery, days after a store sale, hour of sending.
    survey_days_after_delivery: int = 7
    survey_days_after_store_sale: int = 1
    survey_hour: int = 10

    # Labels of rolled-up rows in the cubes and of missing dimension members.
    all_periods: str = "All periods"
    all_channels: str = "All channels"
    all_provinces: str = "All provinces"
    no_province: str = "No province"
    unknown_product: str = "Unknown product"
    month_names: tuple[str, ...] = (
        "January", "February", "March", "April", "May", "June",
        "July", "August", "September", "October", "November", "December",
    )

    # Collation of product names when sales tie on the dashboard ranking.
    name_collation: str = "es_CI_AI"

    def channel_name(self, channel_id: int) -> str:
        return {c[0]: c[2] for c in self.channels}[channel_id]


DEFAULT_CONFIG = WarehouseConfig()
