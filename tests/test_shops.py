import pytest

from pricelake.operators.sql import reference_sql
from pricelake.plans import analytics

from .conftest import assert_same, duck


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_price_gaps_between_shops(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = analytics.source_price_gaps(spark, data_dir)
    assert found.count() > 0
    assert_same(found, duck(data_dir), reference_sql("source_price_gaps"))
