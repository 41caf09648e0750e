"""Exclude the test-only DuckDB SQL modules from the installed package."""

from setuptools import setup
from setuptools.command.build_py import build_py


class BuildWithoutSql(build_py):
    def find_package_modules(self, package, package_dir):
        modules = super().find_package_modules(package, package_dir)
        return [
            (pkg, name, path)
            for pkg, name, path in modules
            if not name.endswith("_sql")
        ]


setup(cmdclass={"build_py": BuildWithoutSql})
