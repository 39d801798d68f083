FROM clean
