"""Library tests. Enables pytest assertion rewriting for the shared helpers so failures show their values."""

import pytest

pytest.register_assert_rewrite("tests.support")
