from tests.conftest import data_dir, scratch, spark

__all__ = ["data_dir", "scratch", "spark"]
