"""Test suite for martloom. The TEST_DATA_DIR environment variable points to the sample extracts."""

import pytest

pytest.register_assert_rewrite("tests.support")
