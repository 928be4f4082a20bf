"""Order totals against SQL."""

from __future__ import annotations

import pytest

from shopframe.plans import fulfilment
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("data", ["odd", "sf001"])
def test_order_total_check(spark, request, data):
    folder = request.getfixturevalue(data)
    found = fulfilment.order_total_check(spark, folder)
    assert found.schema["difference"].dataType.simpleString() == "decimal(34,6)"
    assert_same(found, duck(folder), fulfilment.ORDER_TOTAL_CHECK_SQL)
