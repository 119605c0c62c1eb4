"""Test data and naive reference implementations for validating the library."""

import pytest

pytest.register_assert_rewrite("tests.support.tables")
