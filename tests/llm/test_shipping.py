import subprocess
import sys
from importlib import import_module
from inspect import getmembers, isfunction, signature
from pkgutil import iter_modules

from pyspark import cloudpickle

from aislewright import llm


def test_task_functions_unpickle_without_the_package_installed():
    module_names = (
        module.name
        for module in iter_modules(llm.__path__)
        if module.name != "__main__"
    )
    members = (
        member
        for name in module_names
        for _, member in getmembers(import_module(f".{name}", llm.__name__))
    )
    task_functions = [
        function
        for function in filter(isfunction, members)
        if "batches" in signature(function).parameters
    ]
    script = "import pickle, sys; sys.modules['aislewright'] = None; print(len(pickle.load(sys.stdin.buffer)))"
    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-c", script], input=cloudpickle.dumps(task_functions)
            )
        )
        > 15
    )
