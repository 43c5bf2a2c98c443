"""Enable pytest assertion rewriting so the shared helpers report detailed failures."""

import pytest

pytest.register_assert_rewrite("tests.llm.corpora")
