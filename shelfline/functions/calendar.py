"""Calendar fields shared by training and serving of the demand model.

One definition is used on both sides so a forecast sees the same weekday
numbering the model was trained on (Sunday = 0 ... Saturday = 6).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week_sunday0(col: Column | str) -> Column:
    """0 for Sunday, 1 for Monday, ... 6 for Saturday."""
    return F.dayofweek(col) - F.lit(1)


def calendar_fields(col: Column | str) -> dict[str, Column]:
    """The three calendar features of the demand model, by column name."""
    return {
        "day_of_week": day_of_week_sunday0(col),
        "day_of_month": F.dayofmonth(col),
        "month": F.month(col),
    }
