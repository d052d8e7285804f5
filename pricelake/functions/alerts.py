"""Wording of price alert notifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.money import one_decimal_text, python_float_text

# Notification text (Russian): "Цена выросла/упала на P%" is "Price rose/fell by P%",
# "Было: A ₽ → Сейчас: B ₽" is "Was: A roubles -> Now: B roubles".
ROSE = "выросла"
FELL = "упала"
HEADLINE = "Цена {direction} на {pct}%"
PRICES_LINE = "Было: {prev} ₽ → Сейчас: {latest} ₽"


def alert_message(change_pct: Column, name: Column, source: Column,
                  price_prev: Column, price_latest: Column) -> Column:
    """Three-line alert text: direction and size of the move, product, old and new price."""
    direction = F.when(change_pct > 0, F.lit(ROSE)).otherwise(F.lit(FELL))
    pct = one_decimal_text(F.abs(change_pct))
    return F.concat(
        F.lit("Цена "), direction, F.lit(" на "), pct, F.lit("%\n"),
        F.coalesce(name, F.lit("None")), F.lit(" ("), F.coalesce(source, F.lit("None")), F.lit(")\n"),
        F.lit("Было: "), python_float_text(price_prev), F.lit(" ₽ → Сейчас: "),
        python_float_text(price_latest), F.lit(" ₽"),
    )
