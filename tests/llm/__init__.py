"""Tests for the operators that preprocess text for training."""

import pytest

pytest.register_assert_rewrite("tests.llm.support")
