"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation and can be used in batch and
streaming plans alike.
"""

from platewise.functions.bands import (band, customer_segment, order_size_band, order_value_band,
                                       popularity_score,
                                       rating_band, review_volume_band, right_closed_bins)
from platewise.functions.money import MONEY, MONEY_SUM, money, round_money
from platewise.functions.text import (address_part, clean_phone, email_domain, job_category,
                                      phone_digits)
from platewise.functions.timestamps import (epoch_ms_to_timestamp, parse_utc_timestamp, utc_date,
                                            utc_hour, utc_wall, utc_weekday_name)

__all__ = [
    "band", "customer_segment", "order_size_band", "order_value_band", "popularity_score", "rating_band",
    "review_volume_band", "right_closed_bins", "MONEY", "MONEY_SUM", "money",
    "round_money", "address_part", "clean_phone", "email_domain", "job_category", "phone_digits",
    "epoch_ms_to_timestamp", "parse_utc_timestamp", "utc_date", "utc_hour", "utc_wall",
    "utc_weekday_name",
]
