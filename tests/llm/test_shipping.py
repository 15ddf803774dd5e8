import importlib
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

import quire.llm


def test_modules_unpickle_without_package_installed_on_executors():
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(quire.llm.__path__, "quire.llm.")
    ]
    unpickle_script = (
        "import pickle, sys; sys.modules['quire'] = None; pickle.load(sys.stdin.buffer)"
    )
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(modules),
        check=True,
    )
