"""Column expressions shared by the models and reports (all JVM-side)."""

from shelfwise.functions.typing import (
    day_first_date, iso_date, money, percent, utc_ntz, utc_instant)
from shelfwise.functions.measures import (
    delivery_status, is_late_delivery, is_low_stock, net_sale_amount, rate, stock_buffer_pct)
