SELECT * FROM ${disaccumulate}
