"""The five analytical tables. Each is built only from current raw rows and fully overwritten."""
